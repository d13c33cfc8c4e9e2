"""Seeded train/test splits and samples that are reproducible on any cluster.

Rows are ordered by an MD5 digest of their id, which is independent of partitioning and row order.
"""

import logging
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    greatest,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

from wearlens.domain import LABEL, MIN_TEST_ROWS, MIN_TRAIN_ROWS, SEED
from wearlens.errors import InputError
from wearlens.functions.columns import lookup

log = logging.getLogger(__name__)

_DIGEST_LENGTH = 32
DIGITS_PER_PASS = 3

# The ``purpose`` (hash salt) used for the train/test split.
TEST_SPLIT = ""


def shuffle_key(purpose: str = TEST_SPLIT) -> Column:
    """Return a reading's seeded pseudorandom sort key. Each ``purpose`` gives an independent ordering."""
    salt = f"{purpose}|{SEED}|" if purpose else f"{SEED}|"
    return md5(concat(lit(salt), col("reading_id").cast("string")))


def _prefix_column(purpose: str) -> str:
    return f"_{purpose}_key_prefix"


def key_prefix(purpose: str = TEST_SPLIT) -> Column:
    """Return the leading digits of ``shuffle_key``, to materialize when a split is read repeatedly."""
    return substring(shuffle_key(purpose), 1, DIGITS_PER_PASS).alias(
        _prefix_column(purpose)
    )


def holdout_size(count: int | Column) -> int | Column:
    """Return the number of rows to hold out: 20% of ``count``, rounded to the nearest integer."""
    return floor((count + 2) / 5) if isinstance(count, Column) else (count + 2) // 5


@dataclass(frozen=True)
class Holdout:
    """A train/test split of labelled readings, as a row predicate and the resulting set sizes."""

    is_held_out: Column
    train_size: int
    test_size: int

    def split_name(self) -> Column:
        return when(self.is_held_out, "test").otherwise("train").alias("split_name")

    def check_sizes(self) -> None:
        """Raise if the training set is too small, and warn if the test set is too small."""
        if self.train_size < MIN_TRAIN_ROWS:
            raise InputError(
                f"Only {self.train_size} training rows; at least {MIN_TRAIN_ROWS} are needed"
            )
        if self.test_size < MIN_TEST_ROWS:
            log.warning(
                "Only %d test rows; test metrics will be unreliable", self.test_size
            )


def _count_key_prefixes(
    df: DataFrame, stratum: Column, key: Column, length: int
) -> dict[int, Counter]:
    counts = defaultdict(Counter)
    for name, prefix, count in (
        df.groupBy(stratum, substring(key, 1, length)).count().collect()
    ):
        counts[name][prefix] = count
    return counts


def _find_prefix_at_rank(counts: Counter, rank: int) -> tuple[str, int]:
    """Return the key prefix of the row at the 1-based ``rank``, and that row's rank within the prefix."""
    for prefix in sorted(counts):
        if rank <= counts[prefix]:
            return prefix, rank
        rank -= counts[prefix]
    raise RuntimeError("The readings changed while they were being split")


def stratified_holdout(
    labelled: DataFrame, purpose: str = TEST_SPLIT, allow_unstratified: bool = True
) -> Holdout:
    """Hold out exactly the first 20% of each class in the seeded order. Expects deduplicated readings.

    Falls back to an unstratified split if a class has a single reading, unless ``allow_unstratified`` is False.

    Ranking the rows would sort a whole class in one task. Instead, the cutoff digest is found from
    counts per digest prefix, three hex digits per pass: two passes handle 16 million rows and four handle a
    hundred trillion. The split is then a comparison against the cutoff and needs no shuffle.

    If the readings include their ``key_prefix``, only the few that share the cutoff's prefix are rehashed.
    """
    key = shuffle_key(purpose)
    stratum = col(LABEL)
    length = DIGITS_PER_PASS
    prefix = (
        col(_prefix_column(purpose))
        if _prefix_column(purpose) in labelled.columns
        else None
    )

    def get_comparison_key(boundary: Column) -> Column:
        """Return the stored prefix if it is enough to compare against ``boundary``, otherwise the full key."""
        return (
            key
            if prefix is None
            else when(boundary.startswith(prefix), key).otherwise(prefix)
        )

    counts = _count_key_prefixes(
        labelled, stratum, key if prefix is None else prefix, length
    )
    if allow_unstratified and any(
        prefixes.total() == 1 for prefixes in counts.values()
    ):
        log.warning("A class has a single reading, so the split is not stratified")
        stratum, counts = lit("all"), {"all": sum(counts.values(), Counter())}
    row_count = sum(prefixes.total() for prefixes in counts.values())
    cutoff_ranks = {
        name: holdout_size(prefixes.total()) for name, prefixes in counts.items()
    }
    test_size = sum(cutoff_ranks.values())

    cutoff_digests = dict.fromkeys(cutoff_ranks, "")
    unresolved = {name: "" for name, rank in cutoff_ranks.items() if rank > 0}
    while unresolved:
        for name in list(unresolved):
            unresolved[name], cutoff_ranks[name] = _find_prefix_at_rank(
                counts[name], cutoff_ranks[name]
            )
            if (
                cutoff_ranks[name] == counts[name][unresolved[name]]
                or length >= _DIGEST_LENGTH
            ):
                cutoff_digests[name] = unresolved.pop(name).ljust(_DIGEST_LENGTH, "f")
        if unresolved:
            use_full_digest = all(
                counts[name][digits] <= 16**DIGITS_PER_PASS
                for name, digits in unresolved.items()
            )
            length = _DIGEST_LENGTH if use_full_digest else length + DIGITS_PER_PASS
            boundary = lookup(stratum, unresolved)
            counts = _count_key_prefixes(
                labelled.filter(get_comparison_key(boundary).startswith(boundary)),
                stratum,
                key,
                length,
            )

    if not cutoff_digests:
        return Holdout(lit(False), 0, 0)
    cutoff_digest = lookup(stratum, cutoff_digests)
    return Holdout(
        get_comparison_key(cutoff_digest) <= cutoff_digest,
        row_count - test_size,
        test_size,
    )


def seeded_sample(readings: DataFrame, size: int, purpose: str) -> DataFrame:
    """Return the first ``size`` readings in the seeded order, numbered from 1 in ``sample_no``."""
    keyed_df = readings.withColumn("_key", shuffle_key(purpose))
    row_number = F.row_number().over(Window.orderBy("_key", "reading_id"))
    return (
        keyed_df.orderBy("_key", "reading_id")
        .limit(size)
        .withColumn("sample_no", row_number)
        .drop("_key")
    )


def is_in_training_sample(
    negative_count: Column,
    positive_count: Column,
    max_rows: int,
    seed: int,
    label: str = LABEL,
) -> Column:
    """Return whether a reading is in a seeded hash sample of about ``max_rows`` rows, given the class sizes.

    Each class gets half of the rows plus any quota the other does not use, so rare failures are downsampled last.
    All readings are included if they fit within ``max_rows``.
    """
    class_size = when(col(label) == 1, positive_count).otherwise(negative_count)
    quota = greatest(
        lit(max_rows / 2), max_rows - (negative_count + positive_count - class_size)
    )
    return (xxhash64(lit(seed), "reading_id") / 2.0**64 + 0.5) * class_size <= quota
