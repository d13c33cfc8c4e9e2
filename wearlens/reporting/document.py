"""Markdown rendering of a compliance report."""

from collections.abc import Sequence

from pyspark.sql import Row

from wearlens import domain
from wearlens.functions.metrics import RATE_NAMES

# Display forms used in headings for the abbreviations in column names.
_HEADING_WORD_OVERRIDES = {
    "fnr": "FNR",
    "f1": "F1",
    "l": "L",
    "m": "M",
    "h": "H",
    "pct": "%",
    "prob": "probability",
    "shap": "SHAP",
}

_POLICY_TEXT = f"""\
- A failure is predicted above a probability of {domain.ALERT_THRESHOLD}, and then awaits a human decision.
- A feature has drifted if its Kolmogorov-Smirnov p-value is under {domain.DRIFT_SIGNIFICANCE}.
- The model is retrained every {domain.RETRAIN_EVERY_MONTHS} months, and as soon as more than \
{domain.DRIFT_RETRAIN_PCT}% of its features drift.
- No machine type should have more than {domain.MAX_FNR:.0%} of its failures missed.
- Predictions are retained for {domain.RETENTION_YEARS} years."""


def _format_heading(column: str) -> str:
    text = " ".join(
        _HEADING_WORD_OVERRIDES.get(word, word)
        for word in column.removesuffix("_no").split("_")
    )
    return text[0].upper() + text[1:]


def _format_cell(value: object) -> str:
    if value is None:
        return "N/A"
    text = f"{value:.4f}" if isinstance(value, float) else str(value)
    return " ".join(text.split()).replace("|", "\\|")


def _render_table(rows: Sequence[Row | None] | None, *columns: str) -> str:
    """Render rows as a Markdown table with the given columns, or all columns by default."""
    rows = [row for row in rows or () if row is not None]
    if not rows:
        return "Nothing to report."
    columns = columns or tuple(rows[0].asDict())
    lines = [
        map(_format_heading, columns),
        ["---"] * len(columns),
        *([_format_cell(row[name]) for name in columns] for row in rows),
    ]
    return "\n".join(f"| {' | '.join(line)} |" for line in lines)


def render_report(report: Row) -> str:
    """Render one row from ``build_reports`` as Markdown."""
    performance = report.performance
    drift = report.drift
    explanation = report.explanation
    shap_importances = sorted(
        explanation.shap_importances, key=lambda row: row.shap_rank
    )
    blocks = [
        "# Compliance report",
        f"Created {report.created_at_utc:%Y-%m-%d %H:%M:%S} UTC.",
        "## Executive summary",
        _render_table(
            [
                Row(figure=_format_heading(name), value=text)
                for name, text in report.summary.asDict().items()
            ]
        ),
        "## Model performance",
        _render_table(
            [performance], "accuracy", "train_size", "test_size", "dataset_size"
        ),
        _render_table(
            performance.top_importances,
            "rank_no",
            "display_name",
            "importance",
            "sum_ok",
        ),
        "## Data drift",
        _render_table([drift.status]),
        _render_table(
            [test for test in drift.tests or () if test.in_report],
            "feature",
            "drift_label",
            "p_value",
        ),
        "## Equity across machine types",
        "These figures cover training and test readings alike.",
        _render_table(report.equity.by_type, "machine_type", *RATE_NAMES),
        "### Unequal false negative rates (FNR)",
        _render_table([report.equity.fnr_disparity]),
        "## Explanations",
        _render_table(explanation.coverage),
        "### Local surrogates (LIME)",
        _render_table(
            explanation.lime_terms, "sample_type", "failure_prob", "term", "importance"
        ),
        "### Shapley values (SHAP)",
        _render_table(shap_importances, "feature", "shap_importance"),
        _render_table(
            explanation.shap_terms,
            "sample_type",
            "failure_prob",
            "base_value",
            "feature",
            "shap_value",
        ),
        "## Human oversight",
        _render_table(report.oversight),
        "## Policy in force",
        _POLICY_TEXT,
        f"Missing or broken files: {', '.join(report.missing_files) or 'none'}.",
    ]
    return "\n\n".join(blocks) + "\n"
