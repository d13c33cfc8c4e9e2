"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, replace_word
from wearlens.llm import bpe, queries
from wearlens.runtime import materialize

pytestmark = pytest.mark.slow


def test_each_stage_processes_previous_stage_output(spark, cluttered):
    long_text = generate_text("long", 5_000)
    clean = [
        (n, generate_text(n, 50, lang), lang, source)
        for n, (lang, source) in enumerate([("aa", "x"), ("bb", None)] * 30)
    ]
    clean.append((60, long_text, None, "x"))
    near_dups = [(70, replace_word(long_text, 9), "aa", "x")]
    exact_dups = [
        (80, clean[3][1].replace(" ", "\n"), "bb", "x"),
        clean[4],
        (None, *clean[5][1:]),
    ]
    invalid = [(90, None, "aa", "x"), (91, "", None, None), (92, "1 2 3", "bb", "x")]
    docs = cluttered(clean + near_dups + exact_dups + invalid).coalesce(2)
    input_dtypes, stage_id_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    filtered, exact_deduped, near_deduped, mixed, tokenized = stage_id_counts
    for actual, rows in (
        (filtered, clean + near_dups + exact_dups),
        (exact_deduped, clean + near_dups),
        (near_deduped, clean),
    ):
        assert actual == Counter(row[0] for row in rows)
    assert (
        mixed == tokenized
        and set(mixed) <= set(near_deduped)
        and set(mixed.values()) == {1, 2}
    )
    decoder = bpe.Decoder(bpe.read_ranks(queries.tokenizer_file(queries.BYTE_RANKS)))
    assert all(
        decoder.decode(row.token_ids) == clean[row.doc_id][1] for row in docs.collect()
    )


def test_empty_input(spark, documents_of, tmp_path):
    documents_of([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
