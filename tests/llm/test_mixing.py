"""Tests for source mixing: target sizes, min-cost flow from pools to sources, and document sampling."""

import random
from collections import Counter, defaultdict
from itertools import cycle, product

import pytest

from tests.support import read_rows
from wearlens.llm import flow, queries
from wearlens.llm.mixing import sample_mix, mix_sources
from wearlens.runtime import create_local_dataframe


def reference_targets(sizes):
    """Compute targets by repeatedly capping sources over their limit and redistributing the remaining budget."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name or "")), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if shares[name] > 2 * sizes[name]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("folder", ["corpus_dir", "sample_dir"])
def test_each_source_is_within_half_a_document_of_target(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_source = defaultdict(list)
    rows_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()
    }
    for document in read_rows(data_dir, "documents"):
        row = rows_by_id.pop(document["doc_id"])
        assert row.size == len((document["text"] or "").encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[document["source"]].append(row)
    assert not rows_by_id
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        copies = [row.copies for row in rows if row.size]
        assert max(copies) - min(copies) <= 1


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(monkeypatch, seed):
    monkeypatch.setattr(flow, "STEPS_PER_PASS", 2)
    rng = random.Random(seed)
    memberships = [rng.sample("abc", rng.randint(1, 2)) for _ in range(3)]
    quotas = {source: rng.randrange(6) for source in "abc"}

    def score_flow(routes):
        pool_totals = [sum(route.values()) for route in routes]
        within_quotas = all(
            sum(route.get(name, 0) for route in routes) <= quotas[name]
            for name in "abc"
        )
        return (
            within_quotas and max(pool_totals) <= 4,
            sum(pool_totals),
            -sum(total**2 for total in pool_totals),
        )

    choices = [
        [dict(zip(names, counts)) for counts in product(range(5), repeat=len(names))]
        for names in memberships
    ]
    assert score_flow(
        flow.solve_min_cost_flow(memberships, [2, 2, 2], quotas, max_passes=2)
    ) == max(map(score_flow, product(*choices)))


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    memberships = (
        [["web"]] * 300
        + [["web", "code"], ["code", "web", "web"]] * 50
        + [["code"]] * 100
        + [[], None]
    )
    rows = [(doc_id, "one two", sources) for doc_id, sources in enumerate(memberships)]
    documents = create_local_dataframe(
        spark, rows, "doc_id long, text string, source array<string>"
    )
    mix = mix_sources(documents, {"web": 1, "code": 1}, budget_share=800 / 1004)
    actual = mix.documents.collect()
    assert Counter(source for row in actual for source in row.credited_to) == {
        "web": 200,
        "code": 200,
    }
    assert all(
        row.copies <= 1 and set(row.credited_to) <= set(row.source or ())
        for row in actual
    )
    assert [
        (row.source, row.source_size, row.routed) for row in mix.sources.collect()
    ] == [
        ("code", 400, 400),
        ("web", 800, 400),
        (None, 4, 0),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_sampling_depends_on_seed_but_not_partitioning(documents_of):
    documents = documents_of(
        [(doc_id, "word " * (doc_id % 7), None, "hot") for doc_id in range(300)]
    )

    def collect_mix(df, seed):
        return sorted(
            mix_sources(df, {"hot": 1}, 0.5, seed=seed)
            .documents.select("doc_id", "copies")
            .collect()
        )

    assert (
        collect_mix(documents, 1)
        == collect_mix(documents.repartition(5, "text"), 1)
        != collect_mix(documents, 2)
    )


def test_upsampling_repeats_rows_unchanged(cluttered):
    rows = [(None, "a b", None, None), (None, "a b", None, None), (1, "c", None, "x")]
    mixed_df = sample_mix(
        cluttered([*rows, (2, None), (3, "")]),
        queries.rotating_weights,
        budget_share=9.0,
    )
    assert sorted(mixed_df.collect(), key=str) == sorted(
        cluttered(rows * 2).collect(), key=str
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_yields_no_copies(documents_of, rows):
    mix = mix_sources(documents_of(rows), queries.rotating_weights)
    assert [row.copies for row in mix.documents.collect()] == [0] * len(rows)
