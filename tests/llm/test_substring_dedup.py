"""Tests for substring deduplication against a brute-force count of every sliding window."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import generate_text
from tests.llm.sql import run_sql
from tests.support import assert_same_rows
from wearlens.llm import queries
from wearlens.llm.substring_dedup import remove_repeated_passages


def expected_results(rows, width):
    tokenized = [(doc_id, (text or "").split()) for doc_id, text in rows]
    counts = Counter(
        tuple(words[i : i + width])
        for _, words in tokenized
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized:
        starts = [
            i for i in range(len(words)) if counts[tuple(words[i : i + width])] > 1
        ]
        removed = sorted(
            {start + offset for start in starts for offset in range(width)}
        )
        yield doc_id, len(words), " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), removed


def collect_results(df):
    for row in df.collect():
        removed = [i for span in row.removed_spans for i in range(*span)]
        assert row.n_removed == len(removed)
        yield row.doc_id, row.n_words, row.kept_text, removed


@pytest.mark.parametrize("folder", ["corpus_dir", "sample_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        queries.repeated_passages(spark, data_dir),
        run_sql(queries.REPEATED_PASSAGES_SQL, data_dir),
    )


@pytest.mark.parametrize(("width", "first_level"), [(1, 8), (11, 1), (16, 8)])
def test_matches_reference_when_half_windows_repeat_more_than_full_windows(
    documents_of, width, first_level
):
    rng = random.Random(width)
    rows = [
        (
            n,
            " ".join(
                rng.choices(["x", "y", f"z{n}"], [20, 20, 1], k=rng.randrange(60))
            ),
        )
        for n in range(80)
    ]
    documents = documents_of(rows)
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        actual = sorted(
            collect_results(
                remove_repeated_passages(documents, width, first_level, shard_bytes=100)
            )
        )
    finally:
        documents.sparkSession.conf.unset(
            "spark.sql.execution.arrow.maxRecordsPerBatch"
        )
    assert actual == list(expected_results(rows, width))


def test_window_boundaries_edge_case_ids_and_conflicting_columns(cluttered):
    short = generate_text("short", 34)
    exact = generate_text("exact", 35)
    repeated = generate_text("twice", 36)
    rows = [
        (1, f"a {short} b"),
        (1, f"c {short} d"),
        (None, f"e {exact}"),
        (2, f"{exact} f"),
    ]
    rows += [
        (3, f"{repeated} g {repeated}"),
        (4, generate_text(4, 50)),
        (4, generate_text(4, 50)),
        (5, None),
        (6, short),
    ]
    actual = collect_results(remove_repeated_passages(cluttered(rows)))
    assert sorted(actual, key=str) == sorted(expected_results(rows, 35), key=str)


def test_input_is_scanned_and_shuffled_once_for_all_levels(spark, corpus_dir, capsys):
    result_df = queries.repeated_passages(spark, corpus_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall("FileScan", final_plan)) == 1


def test_empty_input(documents_of):
    assert remove_repeated_passages(documents_of([])).collect() == []
