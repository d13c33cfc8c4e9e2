"""Human review of predictions. The log is entered manually, so matching ignores case and surrounding spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, trim, upper, when

from wearlens.domain import ALERT_THRESHOLD
from wearlens.functions.columns import lookup
from wearlens.operators.ordered import as_of_join
from wearlens.runtime import materialize

ACTIONS = ("APPROVED", "OVERRIDE")
VERDICT_CLASSES = {"NO_FAILURE": 0, "FAILURE": 1}


def is_alert() -> Column:
    """Return whether a logged prediction is a predicted failure, which requires human review."""
    return expr(f"failure_prob > {ALERT_THRESHOLD}D AND failure_prob <= 1")


def action_group() -> Column:
    """Normalize ``review_action`` to 'APPROVED', 'OVERRIDE' or 'OTHER'."""
    action = upper(trim("review_action"))
    return when(action.isin(*ACTIONS), action).otherwise("OTHER")


def verdict_to_label(verdict_col: str) -> Column:
    """Map FAILURE to 1, NO_FAILURE to 0 and anything else to null."""
    return lookup(upper(trim(verdict_col)), VERDICT_CLASSES)


def with_first_review(
    predictions: DataFrame, oversight_log: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Join each prediction to the earliest review of its reading logged at or after the prediction.

    Few readings are ever reviewed, so only their predictions go through the as-of join.
    """
    reviews_df = oversight_log.select(
        "reading_id", "logged_at", "entry_id", *extra_cols
    ).distinct()
    reviewed_ids_df = (
        oversight_log.select("reading_id").distinct().withColumn("_reviewed", lit(True))
    )
    flagged_df = materialize(predictions.join(reviewed_ids_df, "reading_id", "left"))
    reviewed_df = flagged_df.filter("_reviewed")
    unreviewed_df = flagged_df.filter("_reviewed IS NULL")
    matched_df = as_of_join(
        reviewed_df,
        reviews_df,
        "reading_id",
        "scored_at",
        "logged_at",
        "entry_id",
        forward=True,
    )
    return matched_df.unionByName(unreviewed_df, allowMissingColumns=True).drop(
        "_reviewed"
    )


def get_latest_verdicts(oversight_log: DataFrame) -> DataFrame:
    """Return the ``entry_id`` and ``review_label`` of the latest valid verdict for each reading."""
    verdicts_df = oversight_log.withColumn(
        "review_label", verdict_to_label("human_decision")
    )
    return (
        verdicts_df.dropna(subset=["reading_id", "review_label"])
        .groupBy("reading_id")
        .agg(F.max(struct("logged_at", "entry_id", "review_label")).alias("latest"))
        .select("reading_id", "latest.entry_id", "latest.review_label")
    )
