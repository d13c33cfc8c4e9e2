"""Tests for repartitioning a corpus before the operators run."""

from collections import Counter

import pytest

from tests.llm.corpus import edge_case_documents
from wearlens.llm import frames
from wearlens.runtime import materialize


@pytest.fixture(scope="module")
def one_file(cluttered):
    return materialize(
        cluttered([*edge_case_documents(), (None, None), (None, None)]).coalesce(1)
    )


def test_single_file_corpus_is_repartitioned_across_cores_without_row_loss(
    spark, one_file
):
    result_df = frames.repartition_small_table(one_file, bytes_per_task=1)
    assert len(result_df.inputFiles()) == min(
        spark.sparkContext.defaultParallelism, one_file.count()
    )
    assert result_df.dtypes == one_file.dtypes and Counter(
        result_df.collect()
    ) == Counter(one_file.collect())


def test_tiny_and_large_corpora_are_not_repartitioned(one_file, monkeypatch):
    assert frames.repartition_small_table(one_file) is one_file
    monkeypatch.setattr(frames, "_ROW_GROUP_BYTES", 100)
    assert frames.repartition_small_table(one_file, bytes_per_task=1) is one_file
