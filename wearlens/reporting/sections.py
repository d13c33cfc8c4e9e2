"""Report sections as column expressions over a run's parsed artifacts.

Each section reads columns named after the keys of ``READERS``, where null means a missing or malformed artifact.
Sections operate on a single row per run, so any combination of them needs one scan and one shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    struct,
    to_json,
    transform,
    transform_keys,
    try_divide,
    upper,
    when,
)

from wearlens.domain import MACHINE_TYPES
from wearlens.functions.columns import (
    length,
    lookup,
    rank_entries,
    string_array_literal,
)
from wearlens.functions.labels import (
    format_decimal,
    drift_traffic_light,
    needs_retraining,
    format_percent,
)
from wearlens.functions.metrics import RATE_NAMES
from wearlens.sources import artifacts
from wearlens.sources.artifacts import (
    FEATURE_HEADERS,
    SHAP_HEADERS,
    csv_reader,
    json_reader,
    read_latest_artifacts,
)
from wearlens.sources.run_folder import TYPE_METRIC_FIELDS

# Display limits for the lists in a report.
TOP_ENTRIES = 5
SHAP_CASES_SHOWN = 2
DRIFT_RECORDS_SHOWN = 10
DECISIONS_SHOWN = 3

IMPORTANCE_SUM_TOLERANCE = 0.01

# Display names for features stored under technical names.
DISPLAY_NAMES = {
    "Type_encoded": "Type (L/M/H)",
    "Temp_diff": "Temperature Difference",
    "Tool_wear_Torque": "Tool Wear × Torque",
    "OSF_risk": "OSF Risk",
}

_TYPE_METRICS_SCHEMA = (
    f"struct<{', '.join(f'{field}: double' for field in TYPE_METRIC_FIELDS)}>"
)
_CASE_FIELDS = "sample_type: string, prediction: struct<no_failure_prob: double, failure_prob: double>"
_NAME_FIELDS = "feature_names array<string>, class_names array<string>"

READERS = {
    "metrics": json_reader(
        artifacts.METRICS_FILE,
        """accuracy double, train_size bigint, test_size bigint, dataset_size bigint,
           feature_importance map<string, double>""",
    ),
    "fairness": json_reader(
        artifacts.FAIRNESS_FILE,
        f"""bias_detected boolean, overall_accuracy double, overall_precision double, overall_recall double,
            overall_f1 double, demographic_parity double, timestamp string,
            by_type map<string, {_TYPE_METRICS_SCHEMA}>,
            fnr_analysis struct<min_fnr: double, max_fnr: double, fnr_difference: double, fnr_ratio: double,
                fnr_by_type: map<string, double>, bias_detected_due_to_fnr: boolean, warning: string>""",
    ),
    "lime": json_reader(
        artifacts.LIME_FILE,
        f"""{_NAME_FIELDS}, explanations array<struct<{_CASE_FIELDS},
                explanations: array<struct<feature: string, importance: double>>>>""",
    ),
    # base_value may be a scalar or an array, so it is read as a raw JSON string.
    "shap": json_reader(
        artifacts.SHAP_FILE,
        f"""{_NAME_FIELDS}, shap_available boolean, global_importance map<string, double>,
            explanations array<struct<{_CASE_FIELDS}, base_value: string,
                feature_contributions: array<struct<feature: string, shap_value: double>>>>""",
    ),
    "drift": csv_reader(
        artifacts.DRIFT_FILE,
        dict.fromkeys(["feature", "drift_detected"], "string")
        | dict.fromkeys(["p_value", "train_mean", "test_mean"], "double"),
    ),
    "oversight": csv_reader(
        artifacts.OVERSIGHT_FILE,
        dict.fromkeys(
            ["timestamp", "action", "reason", "model_prediction", "human_decision"],
            "string",
        ),
    ),
}

# Reads only the drift column needed by ``drift_status``.
DRIFT_FLAGS_READER = csv_reader(artifacts.DRIFT_FILE, {"drift_detected": "string"})
# Reads the drift columns needed by ``untested_features``.
DRIFT_CAUSES_READER = csv_reader(
    artifacts.DRIFT_FILE,
    dict.fromkeys(["feature", "drift_detected", "error", "note"], "string"),
)


def read_report_artifacts(artifacts_df: DataFrame, *artifact_names: str) -> DataFrame:
    """Return one row per run with the latest version of each named artifact, parsed with ``READERS``."""
    return read_latest_artifacts(
        artifacts_df, **{name: READERS[name] for name in artifact_names}
    )


def build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _coalesce_default(value: Column, default: float | str) -> Column:
    return coalesce(value, lit(default))


def _rank_by_value(map_column: str) -> Column:
    return rank_entries(map_entries(map_column), lambda entry: entry["value"])


def _top_by_magnitude(entries: Column, field: str) -> Column:
    return F.slice(
        rank_entries(
            entries, lambda entry: F.abs(_coalesce_default(entry[field], 0.0))
        ),
        1,
        TOP_ENTRIES,
    )


def top_importances() -> Column:
    """Return the five most important features with display names, and whether all importances sum to one."""
    total = expr(
        "aggregate(map_values(metrics.feature_importance), 0D, (sum, x) -> sum + coalesce(x, 0D))"
    )
    return transform(
        F.slice(_rank_by_value("metrics.feature_importance"), 1, TOP_ENTRIES),
        lambda ranked: build_struct(
            rank_no=ranked.rank_no,
            feature=ranked.entry.key,
            display_name=coalesce(
                lookup(ranked.entry.key, DISPLAY_NAMES), ranked.entry.key
            ),
            importance=ranked.entry.value,
            importance_pct=ranked.entry.value * 100,
            importance_sum=total,
            sum_ok=F.abs(total - 1) <= IMPORTANCE_SUM_TOLERANCE,
        ),
    )


def importance_rankings() -> Column:
    """Return each feature's model importance and SHAP importance, with its rank under each."""
    model_type_key = FEATURE_HEADERS["type_code"]
    shap_type_key = SHAP_HEADERS["type_code"]
    no_key_collision = ~map_contains_key("metrics.feature_importance", shap_type_key)

    def build_rank_map(map_column: str) -> Column:
        pairs = transform(
            _rank_by_value(map_column), lambda ranked: struct(ranked.entry.key, ranked)
        )
        return map_from_entries(coalesce(pairs, array()))

    model_ranks = transform_keys(
        build_rank_map("metrics.feature_importance"),
        lambda name, _: when(
            (name == model_type_key) & no_key_collision, shap_type_key
        ).otherwise(name),
    )
    merged_ranks = map_zip_with(
        model_ranks,
        build_rank_map("shap.global_importance"),
        lambda name, model, shap: build_struct(
            feature=name,
            model_importance=model.entry.value,
            model_rank=model.rank_no,
            shap_importance=shap.entry.value,
            shap_rank=shap.rank_no,
            rank_gap=shap.rank_no - model.rank_no,
            shap_top_five=(shap.rank_no <= TOP_ENTRIES).eqNullSafe(True),
        ),
    )
    return map_values(merged_ranks)


def drift_status() -> Column:
    """Return the drift rate, traffic light and retraining flag, or null if there is no ``drift_detected`` column."""
    monitored_count = expr("bigint(size(drift.records))")
    drifted_count = expr(
        "bigint(size(filter(drift.records, record -> record.drift_detected = 'True')))"
    )
    drift_pct = 100 * drifted_count / monitored_count
    status = build_struct(
        monitored=monitored_count,
        drifted=drifted_count,
        drift_pct=drift_pct,
        light=drift_traffic_light(drift_pct),
        retrain=needs_retraining(drift_pct),
    )
    return when(array_contains("drift.header", "drift_detected"), status)


def drift_table() -> Column:
    """Return each drift record with its status label and formatted p-value."""
    return transform(
        "drift.records",
        lambda test, index: build_struct(
            record_no=index + 1,
            feature=test.feature,
            drift_detected=lookup(test.drift_detected, {"True": True, "False": False}),
            drift_label=lookup(
                test.drift_detected, {"True": "Drift Detected", "False": "No Drift"}
            ),
            p_value=test.p_value,
            p_value_text=format_decimal(test.p_value, 4),
            train_mean=test.train_mean,
            test_mean=test.test_mean,
            in_report=index < DRIFT_RECORDS_SHOWN,
        ),
    )


def untested_features() -> Column:
    """Return the failed or skipped drift tests, using each record's error or note as the cause."""
    outcomes = transform(
        "drift.records",
        lambda test, index: build_struct(
            record_no=index + 1,
            feature=test.feature,
            outcome=when(test.error.isNull(), "skipped").otherwise("failed"),
            cause=coalesce(test.error, test.note),
        ),
    )
    return F.filter(outcomes, lambda entry: entry.cause.isNotNull())


def drift_among_tested() -> Column:
    """Return the number of completed drift tests and the percentage of them that detected drift."""
    tests = F.filter(
        "drift.records", lambda test: test.error.isNull() & test.note.isNull()
    )
    drifted_count = size(F.filter(tests, lambda test: test.drift_detected == "True"))
    drift_pct = when(
        array_contains("drift.header", "drift_detected"),
        try_divide(100.0 * drifted_count, size(tests)),
    )
    return build_struct(tested=size(tests).cast("long"), tested_drift_pct=drift_pct)


def metrics_by_type() -> Column:
    """Return ``(machine_type, figures)`` structs for the types in the fairness artifact, ordered L, M, H."""
    types_sql = f"filter({string_array_literal(MACHINE_TYPES)}, name -> map_contains_key(fairness.by_type, name))"
    return expr(
        f"transform({types_sql}, name -> struct(name AS machine_type, fairness.by_type[name] AS figures))"
    )


def fairness_table() -> Column:
    """Format the performance metrics of each machine type as percentages."""
    rate_fields = {
        column: field
        for field, column in TYPE_METRIC_FIELDS.items()
        if column in RATE_NAMES
    }
    return transform(
        metrics_by_type(),
        lambda row, index: build_struct(
            machine_type=row.machine_type,
            row_no=index + 1,
            **{
                column: format_percent(row.figures[field])
                for column, field in rate_fields.items()
            },
        ),
    )


def fnr_disparity() -> Column:
    """Return the false negative rate disparity and type H failure scarcity, or null if the run is not flagged."""

    def count_failures(machine_type: str) -> Column:
        metrics = f"fairness.by_type['{machine_type}']"
        return expr(
            f"coalesce(try_cast(round({metrics}.sample_size * {metrics}.actual_failure_rate) AS long), 0)"
        )

    analysis = col("fairness.fnr_analysis")
    disparity = build_struct(
        **{f"fnr_{name.lower()}": analysis.fnr_by_type[name] for name in MACHINE_TYPES},
        **{
            name: _coalesce_default(analysis[name], 0.0)
            for name in ("min_fnr", "max_fnr", "fnr_difference")
        },
        fnr_ratio=_coalesce_default(analysis.fnr_ratio, 1.0),
        h_failures=count_failures("H"),
        l_failures=count_failures("L"),
        scarcity_ratio=try_divide(count_failures("L"), count_failures("H")),
    )
    return when(to_json(analysis, {"ignoreNullFields": "true"}) != "{}", disparity)


def lime_terms() -> Column:
    """Return the top five LIME terms by magnitude for each explained case."""

    def build_case_terms(case: Column, index: Column) -> Column:
        return transform(
            _top_by_magnitude(case.explanations, "importance"),
            lambda ranked: build_struct(
                case_no=index + 1,
                rank_no=ranked.rank_no,
                sample_type=_coalesce_default(upper(case.sample_type), "UNKNOWN"),
                term=ranked.entry.feature,
                importance=_coalesce_default(ranked.entry.importance, 0.0),
                no_failure_prob=_coalesce_default(case.prediction.no_failure_prob, 0.0),
                failure_prob=_coalesce_default(case.prediction.failure_prob, 0.0),
            ),
        )

    return flatten(array_compact(transform("lime.explanations", build_case_terms)))


def shap_terms() -> Column:
    """Return the top five SHAP contributions by magnitude for each of the first two explained cases."""

    def build_case_terms(case: Column, index: Column) -> Column:
        base_values = from_json(case.base_value, "array<double>")
        return transform(
            _top_by_magnitude(case.feature_contributions, "shap_value"),
            lambda ranked: build_struct(
                case_no=index + 1,
                rank_no=ranked.rank_no,
                sample_type=_coalesce_default(case.sample_type, "unknown"),
                feature=_coalesce_default(ranked.entry.feature, "Unknown"),
                shap_value=_coalesce_default(ranked.entry.shap_value, 0.0),
                base_value=coalesce(
                    case.base_value.try_cast("double"),
                    get(base_values, 1),
                    get(base_values, 0),
                ),
                failure_prob=_coalesce_default(case.prediction.failure_prob, 0.0),
            ),
        )

    return flatten(
        array_compact(
            transform(
                F.slice("shap.explanations", 1, SHAP_CASES_SHOWN), build_case_terms
            )
        )
    )


def coverage(explainer: str) -> Column:
    """Return the number of features and cases covered by the 'lime' or 'shap' artifact."""
    case_count = length(f"{explainer}.explanations")
    level = when(case_count > 0, "cases")
    if explainer == "shap":
        level = level.when(
            (length("shap.global_importance") > 0) | col("shap.shap_available"),
            "global_only",
        )
    return build_struct(
        explainer=lit(explainer),
        features_analyzed=length(f"{explainer}.feature_names"),
        cases_explained=case_count,
        class_names=concat_ws(", ", f"{explainer}.class_names"),
        coverage=level.otherwise("none"),
    )


def oversight_entries() -> Column:
    """Return the first three human decisions in the run's oversight log, each with the total decision count."""
    return transform(
        F.slice("oversight.records", 1, DECISIONS_SHOWN),
        lambda entry, index: build_struct(
            record_no=index + 1,
            total_decisions=size("oversight.records").cast("long"),
            logged_text=entry.timestamp,
            review_action=entry.action,
            reason=entry.reason,
            model_prediction=entry.model_prediction,
            human_decision=entry.human_decision,
        ),
    )
