"""Tests for the CRF against brute-force enumeration, and for toxicity scoring on held-out documents.

The toxic terms in these tests are synthetic.
"""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, struct, when

from tests.llm.corpus import generate_text
from tests.support import read_rows
from wearlens.llm import crf, queries
from wearlens.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from wearlens.runtime import create_local_dataframe

FAST_SETTINGS = ToxicitySettings(steps=150)


def example(doc_id):
    return f"{generate_text(doc_id, 20)} {'you GRUMBLEWORT' if doc_id % 4 == 0 else 'you'} {generate_text(-doc_id - 1, 20)}"


@pytest.fixture(scope="module")
def model(spark, documents_of):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(122)] + [
        (5, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    documents = [(doc_id, example(doc_id)) for doc_id in range(120)] + [
        (121, None),
        (None, "x"),
    ]
    return fit_toxicity_model(
        documents_of(documents),
        create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        FAST_SETTINGS,
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 6.0])
def test_marginals_match_brute_force_enumeration(transition):
    lengths = [1, 0, 9, 2]
    rng = np.random.default_rng(1)
    tagger = crf.Tagger(rng.normal(size=20), -transition / 2, transition)
    features = rng.integers(20, size=(3, 12))
    unary = []
    pairwise = []
    for scores in np.split(
        tagger.weights[features].sum(axis=0) + tagger.bias, np.cumsum(lengths)[:-1]
    ):
        tags = np.array(list(product((0, 1), repeat=len(scores))))
        pair_indicators = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tags @ scores + transition * pair_indicators.sum(axis=1))
        unary.extend(weights @ tags / weights.sum())
        pairwise.extend(weights @ pair_indicators / weights.sum())
    marginals, pair_marginals = tagger.forward_backward(
        features, crf.first_token_mask(lengths)
    )
    assert marginals == pytest.approx(
        unary, rel=1e-9
    ) and pair_marginals == pytest.approx(pairwise, rel=1e-9)


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == len(read_rows(data_dir, "documents"))
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in eval_pairs if label]) >= 0.88
    assert np.mean([label for label, predicted in eval_pairs if predicted]) >= 0.9


def test_held_out_labels_are_excluded_from_training(spark, documents_of, tmp_path):
    documents = documents_of(
        [(doc_id, example(doc_id)) for doc_id in range(60)]
    ).coalesce(1)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    toxic_if_held_out = "int(crc32(string(doc_id)) % 5 = 0) AS toxic"
    documents.selectExpr("doc_id", toxic_if_held_out).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {
        row.score for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
    } == {0}


def test_spans_with_edge_case_rows_and_conflicting_columns(cluttered, model):
    long_text = f"{generate_text(5, 100_000)} grumblewort"
    texts = [
        None,
        "",
        "?!",
        generate_text(900, 40),
        "😀 é “Grumblewort, grumblewort!” ka",
        long_text,
        long_text,
    ]
    rows = score_toxicity(
        cluttered([(None, text) for text in texts]).coalesce(1), model
    ).collect()
    assert [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in rows
    ] == [
        *([], [], [], []),
        *(["Grumblewort, grumblewort"], ["grumblewort"], ["grumblewort"]),
    ]
    assert [row.toxicity >= 0.5 for row in rows[:5]] == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert (
        rows[0].toxicity == rows[1].toxicity > 0
        and rows[-1] == rows[-2]
        and rows[0].label == "mine"
    )


def test_learns_context_dependent_toxicity_from_span_annotations(documents_of):
    documents = documents_of([(doc_id, example(doc_id)) for doc_id in range(120)])
    start = expr("position('you GRUMBLEWORT', text)") - 1
    spans = when(
        start >= 0, array(struct(start.alias("start"), (start + 15).alias("end")))
    )
    labels = documents.select(
        "doc_id", (start >= 0).alias("toxic"), spans.alias("spans")
    )
    span_model = fit_toxicity_model(documents, labels, FAST_SETTINGS, spans="spans")
    [row] = score_toxicity(
        documents_of([(1, "ka you ki you grumblewort ku")]), span_model
    ).collect()
    assert [row.text[span.start : span.end] for span in row.toxic_spans] == [
        "you grumblewort"
    ]


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_empty_or_single_class_labels_yield_constant_prediction(
    spark, documents_of, labels, is_toxic
):
    documents = documents_of([(1, "some words")])
    constant_model = fit_toxicity_model(
        documents, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert (
        score_toxicity(documents, constant_model).first().toxicity >= 0.5
    ) == is_toxic


def test_empty_input(documents_of, model):
    assert score_toxicity(documents_of([]), model).collect() == []
