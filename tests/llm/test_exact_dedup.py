"""Tests for exact deduplication and the underlying Patricia trie."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import edge_case_documents
from tests.llm.sql import run_sql
from tests.support import assert_same_rows
from wearlens.llm import queries
from wearlens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from wearlens.llm.patricia import PatriciaTrie

KEYS = st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=60)


@settings(deadline=None, database=None)
@given(KEYS, st.sampled_from([0, 2_000, 10**9]))
def test_each_key_is_either_in_trie_or_fully_spilled(keys, max_bytes):
    trie, spilled = PatriciaTrie(), Counter()
    for i, key in enumerate(keys):
        if not trie.insert(key, -i, 1):
            spilled[key] += 1
        elif trie.size > max_bytes:
            spilled.update({entry.key: entry.copies for entry in trie.spill()})
    counts = Counter(keys)
    last_index = {key: i for i, key in enumerate(keys)}
    assert sorted(trie) == sorted(
        (key, -last_index[key], counts[key]) for key in counts if key not in spilled
    )
    assert all(spilled[key] == counts[key] for key in spilled)
    assert trie.terminals == len(counts) - len(spilled) >= min(len(keys), 1)
    assert max_bytes < 10**9 or not spilled


@pytest.mark.parametrize("folder", ["corpus_dir", "sample_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_sql(queries.EXACT_DUPLICATES_SQL, data_dir),
    )


def test_spilling_does_not_change_results(documents_of, corpus_dir):
    marked_df = mark_exact_duplicates(
        documents_of(edge_case_documents()), trie_bytes=12_000
    )
    assert_same_rows(
        marked_df.drop("text", "lang", "source"),
        run_sql(queries.EXACT_DUPLICATES_SQL, corpus_dir),
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(cluttered):
    rows = [(2, "a"), (2, "a"), (None, "a"), (2, "b"), (None, "c"), (None, "c")]
    marked_df = mark_exact_duplicates(cluttered(rows)).select(
        "doc_id", "text", "keep_id", "group_size", "kept", "_group"
    )
    assert Counter(
        row[:5] for row in marked_df.filter("_group = 'mine'").collect()
    ) == Counter(
        [
            (2, "a", 2, 3, True),
            (2, "a", 2, 3, False),
            (None, "a", 2, 3, False),
            (2, "b", 2, 1, True),
            (None, "c", None, 2, True),
            (None, "c", None, 2, False),
        ]
    )


def test_deduplication_leaves_retained_rows_unchanged(cluttered):
    deduped_df = drop_exact_duplicates(
        cluttered([(1, "a\n b"), (2, "a b"), (3, None), (4, "")])
    )
    assert (
        sorted(deduped_df.collect()) == cluttered([(1, "a\n b"), (3, None)]).collect()
    )


def test_empty_input(documents_of):
    assert mark_exact_duplicates(documents_of([])).collect() == []
