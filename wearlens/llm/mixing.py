"""Mix sources according to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pool. Only pool sizes are collected to the driver, which sets each
source's target and allocates words from pools to sources with minimal repetition (see ``flow``). Each pool is then
traversed in repeated passes in seeded hash order, and contiguous ranges of that sequence are assigned to its sources.
Only the range boundaries are looked up, so document selection is a narrow transformation and no text is shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wearlens.errors import InputError
from wearlens.llm import flow
from wearlens.llm.frames import WORD_PATTERN, unused_column_prefix, text_or_empty
from wearlens.operators.ordered import running_sums
from wearlens.runtime import materialize, create_local_dataframe

MAX_POOLS = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
"""A mapping of source to weight, or a function that builds one from the sorted list of sources (nulls last)."""


@dataclass(frozen=True)
class Mix:
    documents: DataFrame
    """Every input row with its word count (``size``), number of ``copies``, and each copy's source (``credited_to``)."""
    sources: DataFrame
    """One row per ``source`` with its available (``source_size``), ``target`` and allocated (``routed``) word counts."""


class _Pool(NamedTuple):
    sources: list[Source]
    words: int


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at ``max_copies`` times its size and redistributing the excess."""
    shares = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if budget < 0 or any(share < 0 for share in shares.values()):
        raise ValueError("Neither the budget nor a weight can be negative")
    targets = dict.fromkeys(sizes, 0.0)
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    for source in sorted(
        filter(shares.get, sizes), key=lambda source: sizes[source] / shares[source]
    ):
        target = min(
            budget_left * shares[source] / weight_left, max_copies * sizes[source]
        )
        targets[source], budget_left, weight_left = (
            float(target),
            budget_left - target,
            weight_left - shares[source],
        )
    return targets


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _membership(documents: DataFrame, source_col: str) -> Column:
    """Return each row's distinct sources as a sorted array, or ``[null]`` if it has none."""
    if not dict(documents.dtypes)[source_col].startswith("array"):
        return array(col(source_col).cast("string"))
    distinct_sources = sort_array(array_distinct(col(source_col).cast("array<string>")))
    return when(F.size(distinct_sources) > 0, distinct_sources).otherwise(
        array(lit(None).cast("string"))
    )


def _collect_pools(doc_sizes: DataFrame) -> list[_Pool]:
    rows = doc_sizes.groupBy("pool").sum("size").limit(MAX_POOLS + 1).collect()
    if len(rows) > MAX_POOLS:
        raise InputError(
            f"The documents have more than {MAX_POOLS} different sets of sources"
        )
    return sorted(
        map(_Pool._make, rows),
        key=lambda pool: list(map(_nulls_last_key, pool.sources)),
    )


def _plan(
    pools: list[_Pool], weights: Weights, budget_share: float, max_copies: int
) -> tuple[list[dict], list[tuple]]:
    """Return each pool's word allocation per source, and the summary rows for ``Mix.sources``."""
    sizes, allocated = Counter(), Counter()
    for pool in pools:
        sizes.update(dict.fromkeys(pool.sources, pool.words))
    names = sorted(sizes, key=_nulls_last_key)
    pool_sizes = [pool.words for pool in pools]
    weights = weights(names) if callable(weights) else weights
    targets = capped_targets(sizes, weights, budget_share * sum(pool_sizes), max_copies)
    quotas = {name: round(target) for name, target in targets.items()}
    allocations = flow.solve_min_cost_flow(
        [pool.sources for pool in pools], pool_sizes, quotas, max_copies
    )
    for allocation in allocations:
        allocated.update(allocation)
    return allocations, [
        (name, sizes[name], targets[name], allocated[name]) for name in names
    ]


def _stretches(
    doc_sizes: DataFrame, pools: list[_Pool], allocations: list[dict]
) -> DataFrame:
    """Compute each pool's ordered ranges (``stretches``), each with a source and an exclusive (pass, hash) upper bound.

    A document belongs to the range containing its midpoint, so each boundary can be off by up to half a document.
    """
    bounds = [
        (pool, range_index, source, *divmod(end, size))
        for (pool, size), allocation in zip(pools, allocations)
        for range_index, (source, end) in enumerate(
            zip(allocation, accumulate(allocation.values()))
        )
    ]
    schema = "pool array<string>, number int, source string, last_pass int, words long"
    bounds = broadcast(create_local_dataframe(doc_sizes.sparkSession, bounds, schema))
    sizes_by_hash = (
        doc_sizes.filter("size > 0")
        .groupBy("pool", "draw")
        .agg(F.sum("size").alias("size"))
    )
    # The end hash is null when a range includes the last document of its final pass.
    end_hash = F.min(when(expr("2 * size_running - size >= 2 * words"), col("draw")))
    return (
        running_sums(sizes_by_hash, ["pool"], ["draw"], ["size"])
        .join(bounds, "pool")
        .groupBy("pool", "number", "source", "last_pass")
        .agg(end_hash.alias("end_draw"))
        .groupBy("pool")
        .agg(
            expr(
                "sort_array(collect_list(struct(number, source, last_pass, end_draw))) AS stretches"
            )
        )
    )


def _assign_sources(ranges: Column, sample_hash: Column, max_copies: int) -> Column:
    """For each pass that selects a document, return the source of the first range that ends after the document."""

    def source_for_pass(pass_index: Column) -> Column:
        def ends_after_document(bound: Column) -> Column:
            before_end = coalesce(sample_hash < bound["end_draw"], lit(True))
            return (pass_index < bound["last_pass"]) | (
                pass_index == bound["last_pass"]
            ) & before_end

        return F.slice(F.filter(ranges, ends_after_document), 1, 1)["source"]

    return flatten(transform(sequence(lit(0), lit(max_copies - 1)), source_for_pass))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 42,
    source_col: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
) -> Mix:
    """Sample whole documents, each up to ``max_copies`` times, to split a word budget across sources by weight.

    The budget is ``budget_share`` times the corpus word count. ``source_col`` holds a source name or an array of
    names. Null is treated as a regular source, and sources without a weight get no allocation. Each copy counts
    towards exactly one source. If sources overlap too much to meet every target, ``routed`` reports the actual
    allocation.

    Sampling depends on the seed and the data, not on row order or partitioning. Null and empty texts have size 0
    and are never selected. Duplicate rows each count towards the size and get the same assignment; IDs may be null.
    Existing output columns are overwritten, and empty input gives empty output. Raises ``InputError`` if there are
    more than ``MAX_POOLS`` distinct sets of sources.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1")
    pool = _membership(documents, source_col)
    size = regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")
    sample_hash = xxhash64(lit(seed), doc_id, text)
    doc_sizes = materialize(
        documents.select(
            pool.alias("pool"), sample_hash.alias("draw"), size.alias("size")
        )
    )
    pools = _collect_pools(doc_sizes)
    allocations, summary = _plan(pools, weights, budget_share, max_copies)

    prefix = unused_column_prefix(documents, "mix")
    pool_col = f"{prefix}_pool"
    ranges_col = f"{prefix}_stretches"
    hash_col = f"{prefix}_draw"
    pool_ranges = broadcast(
        materialize(_stretches(doc_sizes, pools, allocations)).toDF(
            pool_col, ranges_col
        )
    )
    joined = documents.withColumns(
        {pool_col: pool, hash_col: sample_hash, "size": size}
    ).join(pool_ranges, pool_col, "left")
    copy_sources = when(
        col("size") > 0, _assign_sources(col(ranges_col), col(hash_col), max_copies)
    )
    assigned = joined.withColumn(
        "credited_to", coalesce(copy_sources, array().cast("array<string>"))
    )
    return Mix(
        assigned.withColumn("copies", F.size("credited_to")).drop(
            pool_col, ranges_col, hash_col
        ),
        create_local_dataframe(
            documents.sparkSession,
            summary,
            "source string, source_size long, target double, routed long",
        ),
    )


def sample_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
) -> DataFrame:
    """Return one row per copy selected by ``mix_sources``, with only the input columns."""
    wrapped = documents.select("doc_id", "text", "source", struct("*").alias("row"))
    assigned = mix_sources(wrapped, weights, budget_share, max_copies).documents
    return assigned.select("row", explode("credited_to")).select("row.*")
