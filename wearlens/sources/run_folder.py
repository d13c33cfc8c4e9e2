"""Writers for the small model run artifacts used by reports and dashboards.

Each file holds a few rows per feature, machine type or explained case, regardless of the input size.
A writer called without rows overwrites any previous run's file with an empty one in the same format.
"""

import csv
import io
import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Row, SparkSession

from wearlens import storage
from wearlens.domain import CLASS_NAMES, FEATURES, MACHINE_TYPES
from wearlens.models.registry import ModelRegistry
from wearlens.operators.fairness import OVERALL_RATES
from wearlens.runtime import resolve_output_dir
from wearlens.sources import artifacts
from wearlens.sources.artifacts import FEATURE_HEADERS, SHAP_HEADERS

# Drift report columns, and the fairness report's per-type fields mapped to their source columns.
DRIFT_COLUMNS = (
    "feature",
    "drift_detected",
    "p_value",
    "ks_statistic",
    "train_mean",
    "test_mean",
    "train_std",
    "test_std",
    "note",
)
TYPE_METRIC_FIELDS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1_score": "f1_score",
    "actual_failure_rate": "actual_failure_rate",
    "predicted_failure_rate": "predicted_failure_rate",
    "false_positive_rate": "false_positive_rate",
    "false_negative_rate": "false_negative_rate",
    "sample_size": "sample_size",
    "expected_proportion": "expected_proportion",
    "actual_proportion": "actual_proportion",
    "bias_score": "bias_score",
}


def _iter_explained_cases(rows: Sequence[Row]) -> Iterator[tuple[dict, list[Row]]]:
    """Yield each explained reading's shared LIME/SHAP fields and its rows, starting with the failure case."""
    for sample_type in sorted({row.sample_type for row in rows}):
        group = [row for row in rows if row.sample_type == sample_type]
        prediction = {
            "no_failure_prob": 1 - group[0].failure_prob,
            "failure_prob": group[0].failure_prob,
        }
        yield {
            "sample_type": sample_type,
            "sample_index": int(group[0].reading_id),
            "prediction": prediction,
        }, group


class RunFolder:
    """The output folder of a model run. Defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)
        self.models = ModelRegistry(spark, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_text(self, name: str, text: str) -> None:
        storage.write_text(self.spark, self.path(name), text)

    def write_json(self, name: str, document: Mapping) -> None:
        self.write_text(name, json.dumps(document, indent=2, ensure_ascii=False) + "\n")

    def read_json(self, name: str) -> dict:
        """The members of a JSON file; none if it is missing or broken."""
        if not storage.exists(self.spark, self.path(name)):
            return {}
        try:
            return dict(json.loads(storage.read_text(self.spark, self.path(name))))
        except (TypeError, ValueError):
            return {}

    def write_metrics(self, metrics: Mapping, importances: Sequence[Row]) -> None:
        ranked = sorted(importances, key=lambda row: row.rank_no)
        feature_importance = {
            FEATURE_HEADERS.get(row.feature, row.feature): row.importance
            for row in ranked
        }
        self.write_json(
            artifacts.METRICS_FILE,
            {**metrics, "feature_importance": feature_importance},
        )

    def write_tree_graph(self, nodes: Sequence[Row]) -> None:
        """Write one tree's node descriptions as a Graphviz DOT graph."""
        lines = ["digraph tree {", "  node [shape=box, style=rounded];"]
        for node in sorted(nodes, key=lambda node: node.node_no):
            split_condition = (
                [f"{node.feature} <= {node.threshold:.6g}"] if node.feature else []
            )
            stats = f"{node.sample_share:.1%} of rows, {node.failure_share:.1%} failing, gini {node.gini:.3f}"
            label = "\\n".join([*split_condition, stats, node.majority_class])
            lines.append(f'  {node.node_no} [label="{label}"];')
            if node.parent_no is not None:
                lines.append(f"  {node.parent_no} -> {node.node_no};")
        self.write_text(artifacts.TREE_GRAPH_FILE, "\n".join([*lines, "}", ""]))

    def write_lime(self, terms: Sequence[Row] = ()) -> None:
        def rank_terms(rows: list[Row]) -> list[dict]:
            return [
                {
                    "feature": row.term.replace(
                        row.feature, FEATURE_HEADERS[row.feature]
                    ),
                    "importance": row.importance,
                }
                for row in sorted(rows, key=lambda row: -abs(row.importance))
            ]

        document = {
            "feature_names": [FEATURE_HEADERS[name] for name in FEATURES],
            "class_names": CLASS_NAMES,
            "explanations": [
                case | {"explanations": rank_terms(rows)}
                for case, rows in _iter_explained_cases(terms)
            ],
            "lime_available": bool(terms),
        }
        self.write_json(artifacts.LIME_FILE, document)

    def write_shap(
        self, cases: Sequence[Row] | None = (), importances: Sequence[Row] | None = ()
    ) -> None:
        """Update the SHAP file. Two jobs share it, so a section passed as ``None`` is left unchanged."""

        def format_contributions(rows: list[Row]) -> dict:
            entries = [
                {
                    "feature": SHAP_HEADERS[row.feature],
                    "shap_value": row.shap_value,
                    "feature_value": row.feature_value,
                }
                for row in rows
            ]
            return {"base_value": rows[0].base_value, "feature_contributions": entries}

        document = {
            "feature_names": [SHAP_HEADERS[name] for name in FEATURES],
            "class_names": CLASS_NAMES,
            "explanations": [],
            "global_importance": {},
        } | self.read_json(artifacts.SHAP_FILE)
        if cases is not None:
            document["explanations"] = [
                case | format_contributions(rows)
                for case, rows in _iter_explained_cases(cases)
            ]
        if importances is not None:
            document["global_importance"] = {
                SHAP_HEADERS[row.feature]: row.importance for row in importances
            }
        document["shap_available"] = bool(
            document["explanations"] or document["global_importance"]
        )
        self.write_json(artifacts.SHAP_FILE, document)

    def write_drift(
        self, results: Sequence[Row] = (), errors: Mapping[str, str] | None = None
    ) -> None:
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, (*DRIFT_COLUMNS, "error"), lineterminator="\n")
        writer.writeheader()
        for row in results:
            header = FEATURE_HEADERS.get(row.feature, row.feature)
            error = (errors or {}).get(row.feature)
            writer.writerow(row.asDict() | {"feature": header, "error": error})
        self.write_text(artifacts.DRIFT_FILE, buffer.getvalue())

    def write_fairness(
        self, by_type: Sequence[Row] = (), summary: Row | None = None
    ) -> None:
        if summary is None:
            self.write_json(artifacts.FAIRNESS_FILE, {})
            return
        by_type = sorted(by_type, key=lambda row: MACHINE_TYPES.index(row.machine_type))
        document = {
            name: summary[name]
            for name in ("bias_detected", *OVERALL_RATES, "demographic_parity")
        }
        document["by_type"] = {
            row.machine_type: {
                field: row[column] for field, column in TYPE_METRIC_FIELDS.items()
            }
            for row in by_type
        }
        document["timestamp"] = datetime.now(timezone.utc).isoformat()
        if summary.fnr_disparity:
            document["fnr_analysis"] = {
                **{
                    name: summary[name]
                    for name in ("min_fnr", "max_fnr", "fnr_difference", "fnr_ratio")
                },
                "fnr_by_type": {
                    row.machine_type: row.false_negative_rate for row in by_type
                },
                "bias_detected_due_to_fnr": True,
                "warning": f"Failures are missed too often or unequally, most on type {summary.worst_type}.",
            }
        self.write_json(artifacts.FAIRNESS_FILE, document)
