"""Key metrics and health states for the monitoring dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from wearlens.functions.columns import length, lookup
from wearlens.reporting.sections import DRIFT_FLAGS_READER, drift_status
from wearlens.sources import artifacts
from wearlens.sources.artifacts import json_reader, presence_reader

_FAIRNESS_METRICS = ("overall_precision", "overall_recall", "overall_f1")

# Parse only the fields the dashboard needs, to keep shuffles and streaming state small.
PAGE_READERS = {
    "metrics": json_reader(artifacts.METRICS_FILE, "accuracy double"),
    "fairness": json_reader(
        artifacts.FAIRNESS_FILE,
        """bias_detected boolean, overall_precision double, overall_recall double, overall_f1 double,
           by_type struct<L: struct<accuracy: double>>""",
    ),
    "lime": json_reader(
        artifacts.LIME_FILE, "explanations array<struct<sample_type: string>>"
    ),
    "shap": json_reader(artifacts.SHAP_FILE, "shap_available boolean"),
    "drift": DRIFT_FLAGS_READER,
    "model": presence_reader(artifacts.MODEL_FILE),
}


def run_health(artifacts_df: DataFrame) -> DataFrame:
    """Compute each run's metrics and health states from artifacts parsed with ``PAGE_READERS``.

    All metrics and states are null for a run that has neither a metrics artifact nor a fairness report.
    """
    has_data = expr("metrics IS NOT NULL OR fairness IS NOT NULL")
    explainer_count = (length("lime.explanations") > 0).cast("int") + expr(
        "int(shap.shap_available IS TRUE)"
    )
    drifted_count = drift_status().drifted
    columns = {
        "accuracy": expr("coalesce(metrics.accuracy, 0D)"),
        **{name: expr(f"coalesce(fairness.{name}, 0D)") for name in _FAIRNESS_METRICS},
        "model_state": expr("if(model, 'available', 'missing')"),
        "explain_state": lookup(explainer_count, {0: "none", 1: "partial", 2: "full"}),
        "drift_state": when(drifted_count > 0, "drift")
        .when(drifted_count == 0, "no_drift")
        .otherwise("unavailable"),
        "fairness_state": expr(
            """CASE WHEN fairness.by_type IS NULL THEN 'unavailable'
                                         WHEN fairness.bias_detected THEN 'biased' ELSE 'fair' END"""
        ),
    }
    return artifacts_df.select(
        "run_id",
        has_data.alias("has_data"),
        *(when(has_data, value).alias(name) for name, value in columns.items()),
    )
