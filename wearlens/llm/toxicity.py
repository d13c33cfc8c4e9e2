"""Toxic span detection and document scoring with a conditional random field (CRF).

The tagger is trained on token labels, taken from annotated spans when available. With only document-level
labels, a token in a toxic document is labelled toxic if it has a stem that almost never occurs in clean
documents. The document score is a logistic function of the expected toxic token count and the document length,
fitted to the document labels.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from wearlens.llm import crf
from wearlens.llm.frames import (
    with_computed_fields,
    balanced_sample,
    records,
    text_or_empty,
    utf8_bytes,
)
from wearlens.llm.token_features import FEATURE_BUCKETS, Tokeniser, Tokens

# A stem is a toxicity cue if its lift in toxic documents reaches _CUE_LIFT and its log-likelihood ratio reaches
# _STRONG_EVIDENCE. The lower _FAIR_EVIDENCE threshold applies if it covers toxic documents that have no other cue.
_CUE_LIFT = 12.0
_STRONG_EVIDENCE = 12.0
_FAIR_EVIDENCE = 7.0
# Additive smoothing for the toxic and total token counts, so an empty text scores like a short clean one.
_PRIOR_TOXIC, _PRIOR_TOKENS = 0.05, 50
_MAX_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ToxicitySettings:
    max_examples: int = 3_000
    """Maximum number of labelled training rows, sampled by seeded hash and roughly class-balanced."""
    max_example_bytes: int = 20_000
    """Longer rows are excluded from training, as truncation could invalidate the label. They are scored in full."""
    steps: int = 400
    examples_per_step: int = 16
    learning_rate: float = 0.7
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    tagger: crf.Tagger
    calibration: np.ndarray
    """Logistic coefficients, one per summary feature."""

    def scores(self, summaries: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((summaries * self.calibration).sum(axis=1) / 2)


def _compute_marginals(
    tagger: crf.Tagger, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token toxicity probabilities and per-text summary features.

    The features are an intercept, the log expected toxic token count and the log expected toxic token fraction.
    """
    marginals, _ = tagger.forward_backward(
        tokens.features, crf.first_token_mask(tokens.counts)
    )
    n_texts = len(tokens.counts)
    log_toxic = np.log(
        np.bincount(np.repeat(np.arange(n_texts), tokens.counts), marginals, n_texts)
        + _PRIOR_TOXIC
    )
    return marginals, np.column_stack(
        [np.ones(n_texts), log_toxic, log_toxic - np.log(tokens.counts + _PRIOR_TOKENS)]
    )


def _extract_toxic_spans(tokens: Tokens, marginals: np.ndarray) -> list[list[tuple]]:
    """Return each text's runs of tokens with toxicity probability above 0.5, as (start, end, max probability)."""
    spans = [[] for _ in tokens.counts]
    toxic_indices = np.flatnonzero(marginals > 0.5)
    previous = None
    for token, text in zip(
        toxic_indices,
        np.searchsorted(np.cumsum(tokens.counts), toxic_indices, side="right"),
    ):
        if previous != (token - 1, text):
            spans[text].append((int(tokens.starts[token]), 0, 0.0))
        start, _, max_prob = spans[text][-1]
        spans[text][-1], previous = (
            start,
            int(tokens.ends[token]),
            max(max_prob, marginals[token]),
        ), (token, text)
    return spans


def _deduplicated_indices(examples: Sequence[Tokens]) -> Iterator[int]:
    """Yield example indices, skipping near-duplicates of earlier examples, whose rare words would look like cues."""
    seen: set[int] = set()
    for i, tokens in enumerate(examples):
        word_hashes = tokens.features[-1].tolist()
        sketch = sorted(
            set(
                map(
                    hash,
                    zip(word_hashes, word_hashes[1:], word_hashes[2:], word_hashes[3:]),
                )
            )
        )[:8]
        if 2 * len(seen.intersection(sketch)) <= len(sketch):
            yield i
        seen.update(sketch)


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each stem's observed toxic rate against the base rate for all stems."""
    total = np.maximum(n_toxic + n_clean, 1)
    toxic_term = n_toxic * np.log(np.maximum(n_toxic, 1) / total / base_rate)
    return (
        toxic_term + n_clean * np.log(np.maximum(n_clean, 1) / total / (1 - base_rate))
    ) * (toxic_term > 0)


def infer_token_labels(
    examples: Sequence[Tokens], is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Infer token labels from document-level labels.

    A stem is counted once per distinct word in each document, and must occur in at least two toxic documents.
    """
    stems = [
        doc.features[:, np.unique(doc.features[-1], return_index=True)[1]].ravel()
        for doc in examples
    ]

    def count_stems(stem_arrays: Iterable[np.ndarray]) -> np.ndarray:
        return np.bincount(
            np.concatenate([[0], *stem_arrays]), minlength=FEATURE_BUCKETS
        )

    uncovered_docs = list(compress(stems, is_toxic))
    n_toxic = count_stems(uncovered_docs)
    n_clean = count_stems(compress(stems, ~is_toxic))
    toxic_total = n_toxic.sum()
    clean_total = n_clean.sum()
    has_high_lift = n_toxic * (clean_total / toxic_total) >= _CUE_LIFT * n_clean
    candidates = np.flatnonzero(
        has_high_lift & (count_stems(map(np.unique, uncovered_docs)) > 1)
    )
    n_clean = n_clean[candidates]
    is_cue = np.zeros(FEATURE_BUCKETS, bool)
    is_cue[candidates] = (
        _log_likelihood_ratio(
            n_toxic[candidates], n_clean, toxic_total / (toxic_total + clean_total)
        )
        >= _STRONG_EVIDENCE
    )
    while len(candidates) and (
        uncovered_docs := [doc for doc in uncovered_docs if not is_cue[doc].any()]
    ):
        n_toxic = count_stems(uncovered_docs)
        llr = _log_likelihood_ratio(
            n_toxic[candidates], n_clean, n_toxic.sum() / (n_toxic.sum() + clean_total)
        )
        if llr.max() < _FAIR_EVIDENCE or is_cue[candidates[llr.argmax()]]:
            break
        is_cue[candidates[llr.argmax()]] = True
    return [
        is_cue[tokens.features].any(axis=0) & label
        for tokens, label in zip(examples, is_toxic)
    ]


def _spans_to_token_labels(tokens: Tokens, spans: Sequence | None) -> np.ndarray:
    tags = np.zeros(len(tokens.starts), bool)
    for span in spans or ():
        if span and None not in (span["start"], span["end"]):
            tags |= (tokens.starts < span["end"]) & (tokens.ends > span["start"])
    return tags


def _fit_platt_scaling(
    summaries: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling: logistic regression on smoothed labels, using Newton's method with a bounded step size."""
    if not is_toxic.any():
        return np.array([-np.inf, 0, 0])
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    coefficients = np.zeros(3)
    ridge = np.diag([1e-3, 1.0, 1.0])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-summaries @ coefficients))
        hessian = summaries.T * weights * probs * (1 - probs) @ summaries + ridge
        step = np.linalg.solve(
            hessian, weights * (targets - probs) @ summaries - ridge @ coefficients
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "toxic",
    spans: str | None = None,
) -> ToxicityModel:
    """Train on a bounded sample of documents labelled 0 or 1. With no toxic examples, every score will be 0.

    ``spans`` optionally names a column of ``labels_df`` holding each toxic span's zero-based ``start`` and ``end``
    character offsets. Labels with no matching document are ignored; duplicate ids resolve to ``max(text)``.
    """
    valid_labels_df = labels_df.filter(col(label).cast("int").isin(0, 1)).select(
        col(doc_id).alias("id"),
        col(label).cast("boolean").alias("label"),
        xxhash64(lit(settings.seed), doc_id).alias("draw"),
        (col(spans) if spans else lit(None).cast("int")).alias("spans"),
    )
    sample_df = balanced_sample(valid_labels_df, settings.max_examples)
    texts_df = documents_df.select(
        col(doc_id).alias("id"), text_or_empty(text).alias("text")
    )
    train_df = texts_df.filter(octet_length("text") <= settings.max_example_bytes).join(
        broadcast(sample_df), "id"
    )
    rows = (
        train_df.groupBy(*sample_df.columns)
        .agg(make_valid_utf8(F.max("text")).alias("text"))
        .collect()
    )
    return _fit_examples(
        sorted(rows, key=lambda row: (row.draw, row.label)),
        settings,
        annotated=bool(spans),
    )


def _fit_examples(
    rows: list[Row], settings: ToxicitySettings, annotated: bool
) -> ToxicityModel:
    tokeniser = Tokeniser()
    tokens = [tokeniser([row.text]) for row in rows]
    unique_indices = list(_deduplicated_indices(tokens))
    rows, tokens = [rows[i] for i in unique_indices], [
        tokens[i] for i in unique_indices
    ]

    is_toxic = np.array([row.label for row in rows], bool)
    if annotated:
        tags = [
            _spans_to_token_labels(doc_tokens, row.spans)
            for doc_tokens, row in zip(tokens, rows)
        ]
    else:
        tags = infer_token_labels(tokens, is_toxic)
    chains = [
        crf.Chain(doc_tokens.features, doc_tags)
        for doc_tokens, doc_tags in zip(tokens, tags)
    ]
    tagger = crf.fit_tagger(
        chains,
        settings.steps,
        settings.examples_per_step,
        settings.learning_rate,
        settings.seed,
    )
    summaries = np.array(
        [_compute_marginals(tagger, doc_tokens)[1][0] for doc_tokens in tokens]
    )
    # Weight by inverse sampling rate to correct for class balancing.
    weights = np.array([1 / row.rate for row in rows])
    return ToxicityModel(
        tagger,
        _fit_platt_scaling(
            summaries, is_toxic, weights * len(rows) / max(weights.sum(), 1)
        ),
    )


def _batch_texts(texts: list[bytes]) -> Iterator[list[str]]:
    """Yield batches of whole decoded texts, small enough for their tokens to fit in the CPU cache."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.decode(errors="replace"))
        batch_bytes += len(text)
        if batch_bytes >= _MAX_CHARS_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (zero-based, end-exclusive character offsets) for the full text.

    Null and empty texts have no spans and score like a text with no toxic tokens. Rows are scored independently,
    and existing columns with these names are replaced. The model has a fixed size of 16 MB.
    """
    model_bc = documents_df.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(
        pa.struct({"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()})
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for tokens in map(Tokeniser(), _batch_texts(texts.to_pylist())):
            marginals, summaries = _compute_marginals(model_bc.value.tagger, tokens)
            scores.extend(model_bc.value.scores(summaries))
            spans.extend(_extract_toxic_spans(tokens, marginals))
        return records(
            toxicity=pa.array(scores, pa.float64()),
            toxic_spans=pa.array(spans, spans_type),
        )

    output_schema = "toxicity double, toxic_spans array<struct<start: int, end: int, probability: double>>"
    return with_computed_fields(
        documents_df, utf8_bytes(text), score_batch, output_schema
    )
