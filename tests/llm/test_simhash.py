"""Tests for SimHash grouping and connected components against a brute-force all-pairs reference."""

import random
import re

import pytest
import xxhash

from tests.llm.corpus import edge_case_documents, generate_text, replace_word
from tests.support import assert_same_rows, collect_rows
from wearlens.llm import components, queries, simhash
from wearlens.llm.components import connected_components
from wearlens.llm.frames import row_key, select_rows_by_key
from wearlens.runtime import materialize, create_local_dataframe


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def close_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if (x ^ y).bit_count() <= distance
    ]


def test_groups_match_all_pairs_reference(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text, *_ in edge_case_documents()
    }
    groups = reference_components(fingerprints, close_pairs(fingerprints, 4))
    assert (
        max(
            len({fingerprints[member] for member in group}) for group in groups.values()
        )
        > 5
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min(groups[doc_id]),
        }
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_connectivity_is_preserved_with_random_bit_flips_and_skewed_segments(
    spark, distance
):
    rng, values = random.Random(distance), set()
    for _ in range(200):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        values |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    values |= {rng.getrandbits(24) << 40 for _ in range(150)}
    signed = {value - (value >> 63 << 64): value for value in values}
    df = create_local_dataframe(
        spark, [[value] for value in signed], "fingerprint long"
    )
    edges = simhash.link_fingerprints(df, distance, block_size=16).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, close_pairs(signed, distance)
    )


def test_connected_components_of_chain_star_and_pairs_across_tasks(spark):
    edges = [(node, node + 1) for node in range(120)] + [
        (-7, -node) for node in range(8, 100)
    ]
    edges += [(node, node + 1) for node in range(1000, 1040, 2)] * 2
    actual = connected_components(
        create_local_dataframe(spark, edges, "one long, other long"), links_per_task=70
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(expected)
    assert {
        node: frozenset(member for member, member_root in actual if member_root == root)
        for node, root in actual
    } == expected


def test_keeps_one_row_per_group_and_preserves_columns(cluttered):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (4, text),
        (4, text),
        (9, replace_word(text, 7)),
        (None, text),
        (4, other_text),
        (None, None),
        (None, None),
    ]
    documents = cluttered(rows)
    deduped_df = simhash.drop_near_duplicates(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert_same_rows(
        deduped_df, collect_rows(cluttered([(4, text), (4, other_text), (None, None)]))
    )


def test_select_rows_by_key_shuffles_each_side_once(documents_of, capsys):
    documents = documents_of([(1, "a"), (2, "b")])
    join_key = row_key("doc_id", "text")
    select_rows_by_key(
        documents,
        join_key,
        materialize(documents.select(join_key.alias("kept"))).hint("merge"),
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input(documents_of):
    assert simhash.near_duplicate_groups(documents_of([])).collect() == []


@pytest.fixture
def broadcast_keys(monkeypatch, capsys):
    """Return a helper that runs an operator and collects its broadcast join keys, including in materialized steps."""

    def explain_then_materialize(df):
        df.collect()
        df.explain()
        return materialize(df)

    def collect_broadcast_keys(operator, documents):
        explain_then_materialize(operator(documents))
        joins = re.findall(r"BroadcastHashJoin \[(.*?)\]", capsys.readouterr().out)
        return {tuple(re.findall(r"(\w+)#", keys)) for keys in joins}

    for module in (simhash, components):
        monkeypatch.setattr(module, "materialize", explain_then_materialize)
    return collect_broadcast_keys


def test_signatures_and_row_keys_are_never_broadcast(documents_of, broadcast_keys):
    documents = materialize(
        documents_of([(n, generate_text(n, 30)) for n in range(20)])
    )
    assert not broadcast_keys(simhash.drop_near_duplicates, documents) & {
        ("wildcard", "rest"),
        ("_identity",),
    }


def test_only_skewed_segments_and_large_groups_are_broadcast(
    documents_of, broadcast_keys
):
    text = generate_text(1, 300)
    documents = materialize(
        documents_of([(n, replace_word(text, n)) for n in range(20)])
    )
    assert broadcast_keys(simhash.near_duplicate_groups, documents) <= {
        ("low", "high", "value"),
        ("facts_key",),
    }
