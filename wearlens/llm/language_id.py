"""Language identification with a byte-level recurrent network.

Each text is lowercased and split into windows, which the network reads in both directions. Probabilities are
averaged over all positions, so a document's score approximates the fraction written in the predicted language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    xxhash64,
)

from wearlens.llm import gru
from wearlens.llm.frames import (
    with_computed_fields,
    balanced_sample,
    records,
    text_or_empty,
    utf8_bytes,
)

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_PROBABILITIES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageSettings:
    max_examples: int = 8_000
    """Maximum number of labelled training rows, sampled by seeded hash and roughly balanced across languages."""
    example_characters: int = 1_000
    """Maximum length of the passage taken from each sampled row, starting at a seeded offset."""
    window_bytes: int = 64
    units: int = 8
    """Hidden state size per direction. Increase both units and steps when training on dozens of languages."""
    steps: int = 300
    windows_per_step: int = 96
    learning_rate: float = 0.04
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network
    window_bytes: int

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the language probabilities for each lowercased text, averaged over its bytes."""
        windows, text_indices, valid_lengths = _cut(texts, self.window_bytes)
        totals = np.zeros((len(texts), len(self.languages)))
        batch_size = max(
            _PROBABILITIES_PER_BATCH // (self.window_bytes * len(self.languages)), 64
        )
        for start in range(0, len(windows), batch_size):
            batch = slice(start, start + batch_size)
            probs = gru.predict_position_probabilities(self.network, windows[batch])
            probs *= np.arange(self.window_bytes)[:, None, None] < valid_lengths[batch]
            np.add.at(totals, text_indices[batch], probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        encoded = [
            text.lower().encode() if _LETTER.search(text) else b"" for text in texts
        ]
        probs = self.probabilities(encoded)
        labels = [
            self.languages[best] if text else UNDETERMINED
            for text, best in zip(encoded, probs.argmax(axis=1))
        ]
        return labels, probs.max(axis=1)


def _cut(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into space-padded windows. Return the windows, their text indices and their unpadded lengths."""
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-lengths // width)
    padded = b"".join(
        text.ljust(count * width) for text, count in zip(texts, window_counts.tolist())
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_indices = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    )
    valid_lengths = np.minimum(lengths[text_indices] - width * window_indices, width)
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, width),
        text_indices,
        valid_lengths,
    )


def _training_batches(
    passages: list[list[bytes]], settings: LanguageSettings, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of windows at random offsets indefinitely, sampling languages uniformly."""
    width = settings.window_bytes
    while True:
        labels = rng.integers(len(passages), size=settings.windows_per_step)
        texts = []
        for label, (passage_frac, offset_frac) in zip(
            labels, rng.random((len(labels), 2))
        ):
            passage = passages[label][int(passage_frac * len(passages[label]))]
            start = int(offset_frac * max(len(passage) - width // 2, 0))
            texts.append(passage[start : start + width])
        windows, _, valid_lengths = _cut(texts, width)
        yield windows, labels, (
            (np.arange(width) < valid_lengths[:, None]) / valid_lengths.sum()
        ).astype(np.float32)


def fit_language_model(
    labelled: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Train on a bounded sample of rows that have a language label and contain at least one letter.

    If there are no such rows, the returned model has no languages.
    """
    examples = labelled.select(
        col(language).cast("string").alias("label"), text_or_empty(text).alias("text")
    )
    sample_hash = xxhash64(lit(settings.seed), "text")
    max_chars = settings.example_characters
    start = (
        pmod(sample_hash, greatest(length("text") - max_chars + 1, lit(1))).cast("int")
        + 1
    )
    passage = make_valid_utf8(substring("text", start, max_chars))
    examples = examples.filter("label IS NOT NULL").select(
        "label", sample_hash.alias("draw"), passage.alias("passage")
    )
    passages: dict[str, list[bytes]] = {}
    for row in balanced_sample(examples, settings.max_examples).collect():
        if _LETTER.search(row.passage):
            passages.setdefault(row.label, []).append(row.passage.lower().encode())

    languages = tuple(sorted(passages))
    rng = np.random.default_rng(settings.seed)
    network = gru.init_network(len(languages), settings.units, rng)
    if len(languages) > 1:
        batches = _training_batches(
            [passages[name] for name in languages], settings, rng
        )
        gru.train(
            network,
            batches,
            np.linspace(
                settings.learning_rate, 0, settings.steps, endpoint=False
            ).tolist(),
        )
    return LanguageModel(languages, network, settings.window_bytes)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each document's most likely language as ``lang_pred`` and its probability as ``lang_score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Rows are scored independently, and existing output columns are overwritten.
    The model has only a few thousand parameters, so it is serialized in the task closure.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        labels, scores = model.predict(
            [raw.decode(errors="replace") for raw in texts.to_pylist()]
        )
        return records(
            lang_pred=pa.array(labels, pa.string()), lang_score=pa.array(scores)
        )

    return with_computed_fields(
        documents,
        utf8_bytes(text),
        predict_batch,
        "lang_pred string, lang_score double",
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text: str = "text",
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``min_score``, returning only the input columns.

    The default threshold accepts a text that is split evenly between two of the model's languages.
    """
    wrapped = documents.select(col(text).alias("text"), struct("*").alias("row"))
    scored = identify_languages(wrapped, model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= min_score)
    ).select("row.*")
