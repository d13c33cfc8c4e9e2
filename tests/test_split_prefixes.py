"""Tests for splits computed from materialized hash prefixes, using synthetic readings."""

import pytest
from wearlens.operators import split
from wearlens.runtime import materialize


class FitIntercepted(Exception):
    """Raised to abort a job at its first fit and capture the training rows."""


@pytest.mark.parametrize(
    ("digits", "sound", "failed"),
    [(1, 5000, 333), (3, 30_000, 333), (3, 13, 2), (1, 120, 1)],
)
def test_materialized_prefix_produces_same_holdout(
    spark, monkeypatch, digits, sound, failed
):
    monkeypatch.setattr(split, "DIGITS_PER_PASS", digits)
    labelled_df = spark.range(sound + failed).selectExpr(
        "id AS reading_id", f"int(id < {failed}) AS machine_failure"
    )
    prefixed_df = materialize(labelled_df.select("*", split.key_prefix("validation")))
    expected, actual = (
        split.stratified_holdout(df, "validation") for df in (labelled_df, prefixed_df)
    )
    assert (actual.train_size, actual.test_size) == (
        expected.train_size,
        expected.test_size,
    )
    assert (
        prefixed_df.filter(actual.is_held_out == expected.is_held_out).count()
        == sound + failed
    )


def test_only_boundary_readings_are_rehashed(spark):
    labelled_df = spark.range(20_000).selectExpr(
        "id AS reading_id", "0 AS machine_failure"
    )
    prefixed_df = materialize(labelled_df.select("*", split.key_prefix()))
    holdout = split.stratified_holdout(prefixed_df)
    null_ids_df = prefixed_df.withColumn("reading_id", prefixed_df["reading_id"] + None)
    assert 0 < null_ids_df.filter(holdout.is_held_out.isNull()).count() < 20
