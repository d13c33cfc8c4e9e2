"""The compliance report for a model run: an executive summary and its supporting sections."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    format_string,
    isnull,
    when,
)

from wearlens.functions.labels import format_decimal, format_percent
from wearlens.operators.fairness import OVERALL_RATES
from wearlens.reporting import sections
from wearlens.reporting.sections import READERS, build_struct
from wearlens.sources.outputs import save_table

log = logging.getLogger(__name__)


def executive_summary() -> Column:
    """Format the key metrics and statuses as text, using 'N/A' where the source artifact is missing."""

    def text_or_na(artifact: str, text: Column) -> Column:
        return when(isnull(artifact), "N/A").otherwise(text)

    def percent_or_na(artifact: str, field: str) -> Column:
        return text_or_na(artifact, format_percent(col(f"{artifact}.{field}")))

    drift = sections.drift_status()
    drift_text = format_string(
        "%s%% (%d/%d features)",
        format_decimal(drift.drift_pct, 1),
        drift.drifted,
        drift.monitored,
    )
    has_lime, has_shap = (
        sections.coverage(explainer).coverage != "none"
        for explainer in ("lime", "shap")
    )
    return build_struct(
        test_accuracy=percent_or_na("metrics", "accuracy"),
        **{
            name: percent_or_na("fairness", name)
            for name in (*OVERALL_RATES, "demographic_parity")
        },
        equity=text_or_na(
            "fairness",
            expr("if(fairness.bias_detected, 'Bias Detected', 'No major bias')"),
        ),
        drift=when(drift.isNull(), "N/A (0/0 features)").otherwise(drift_text),
        explainability=when(has_lime & has_shap, "LIME + SHAP")
        .when(has_lime, "LIME only")
        .when(has_shap, "SHAP only")
        .otherwise("Missing"),
    )


def build_reports(runs_df: DataFrame, artifacts_df: DataFrame) -> DataFrame:
    """Build one nested report per ``run_id`` in ``runs_df`` from the run's readable artifacts."""
    joined_df = runs_df.select("run_id").join(
        sections.read_report_artifacts(artifacts_df, *READERS), "run_id", "left"
    )
    missing_files = [
        when(isnull(name), reader.file_name) for name, reader in READERS.items()
    ]
    report_columns = {
        "created_at_utc": expr("convert_timezone('UTC', localtimestamp())"),
        "summary": executive_summary(),
        "performance": build_struct(
            **{
                name: col(f"metrics.{name}")
                for name in ("accuracy", "train_size", "test_size", "dataset_size")
            },
            top_importances=sections.top_importances(),
        ),
        "drift": build_struct(
            status=sections.drift_status(), tests=sections.drift_table()
        ),
        "equity": build_struct(
            **{
                name: col(f"fairness.{name}")
                for name in (*OVERALL_RATES, "demographic_parity", "bias_detected")
            },
            by_type=sections.fairness_table(),
            fnr_disparity=sections.fnr_disparity(),
        ),
        "explanation": build_struct(
            coverage=array(sections.coverage("lime"), sections.coverage("shap")),
            lime_terms=sections.lime_terms(),
            shap_importances=F.filter(
                sections.importance_rankings(), lambda row: row.shap_top_five
            ),
            shap_terms=sections.shap_terms(),
        ),
        "oversight": sections.oversight_entries(),
        "missing_files": array_compact(array(*missing_files)),
    }
    return joined_df.select(
        "run_id", *(column.alias(name) for name, column in report_columns.items())
    )


def publish_reports(
    runs_df: DataFrame, artifacts_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the reports to the table ``compliance_reports``, log what they had to do without, and return them."""
    reports_df = save_table(
        build_reports(runs_df, artifacts_df), f"{output_dir}/compliance_reports"
    )
    missing_counts_df = (
        reports_df.select(explode("missing_files").alias("file_name"))
        .groupBy("file_name")
        .count()
    )
    for file_name, count in sorted(missing_counts_df.collect()):
        log.warning(
            "%s is missing or broken in %d run(s); see the column missing_files",
            file_name,
            count,
        )
    return reports_df
