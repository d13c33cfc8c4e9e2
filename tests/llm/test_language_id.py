"""Tests for the GRU and for language identification, evaluated on held-out documents."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, generate_text
from tests.support import read_rows
from wearlens.llm import gru, queries
from wearlens.llm.frames import balanced_sample
from wearlens.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

FAST_SETTINGS = LanguageSettings(steps=60, windows_per_step=32, max_examples=40)


@pytest.fixture(scope="module")
def examples(documents_of):
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id in range(20)
        for lang in SYLLABLES
    ]
    return documents_of(
        [*rows, (None, None, "aa"), (1, "123", "digits"), (2, "no label", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(3, size=(2, 6)).astype(np.uint8)
    labels = np.array([2, 0])
    weights = rng.random((2, 6))

    def loss(perturbed):
        return -(
            np.log(
                gru.predict_position_probabilities(perturbed, windows)[
                    :, labels, [0, 1]
                ]
            )
            * weights.T
        ).sum()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels, weights)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_held_out_accuracy(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(documents_of):
    rows = [
        (
            n,
            generate_text(n, 10),
            "held out" if zlib.crc32(b"%d" % n) % 4 == 2 else "aa",
        )
        for n in range(40)
    ]
    assert queries.train_language_model(documents_of(rows)).languages == ("aa",)


def test_long_text_is_scored_without_truncation(model):
    prefix = generate_text(1, 5_000, "bb")
    body = generate_text(2, 20_000, "aa")
    [language], [score] = model.predict([f"{prefix} {body}"])
    assert language == "aa" and score == pytest.approx(
        len(body) / len(f"{prefix} {body}".encode()), abs=0.03
    )


def test_model_is_independent_of_input_partitioning(examples, model):
    retrained = fit_language_model(examples.repartition(5, "text"), FAST_SETTINGS)
    assert retrained.languages == model.languages == tuple(SYLLABLES)
    assert all(
        np.array_equal(*params) for params in zip(retrained.network, model.network)
    )


def test_edge_case_rows_and_conflicting_columns(cluttered, model):
    labels = {
        None: "und",
        "": "und",
        "12 ?! 😀": "und",
        generate_text(77, 30, "cc").upper(): "cc",
        generate_text(78, 30, "bb"): "bb",
    }
    rows = [(None, text) for text in labels] * 2
    actual = identify_languages(cluttered(rows).coalesce(2), model).collect()
    assert [(row.lang_pred, round(row.lang_score)) for row in actual] == [
        (labels[t], labels[t] != "und") for _, t in rows
    ]
    identified = [(doc_id, text) for doc_id, text in rows if labels[text] != "und"]
    assert (
        filter_by_language_score(cluttered(rows).coalesce(2), model).collect()
        == cluttered(identified).collect()
    )


def test_text_without_dominant_language_is_filtered_out(documents_of, model):
    mixed_text = " ".join(
        generate_text(3, 400, lang).encode()[:1000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    assert filter_by_language_score(documents_of([(1, mixed_text)]), model).isEmpty()


def test_empty_training_set_predicts_undetermined(documents_of):
    untrained_model = fit_language_model(documents_of([]))
    assert identify_languages(documents_of([]), untrained_model).collect() == []
    assert identify_languages(documents_of([(1, "text")]), untrained_model).first()[
        -2:
    ] == ("und", 0)


def test_balanced_sample_is_bounded_and_keeps_rare_label(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 30, 'rare', 'common') AS label", "xxhash64(id) AS draw"
    )
    label_counts = dict(balanced_sample(df, 200).groupBy("label").count().collect())
    assert 150 < sum(label_counts.values()) <= 200 and label_counts["rare"] >= 25
