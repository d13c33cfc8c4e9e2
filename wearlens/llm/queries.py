"""Queries that run each corpus operator on a full table in a data directory, using the standard build settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding). Vocabularies are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import hashlib
import logging
import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from wearlens.errors import InputError
from wearlens.llm.bpe import encode_and_decode
from wearlens.llm.exact_dedup import mark_exact_duplicates
from wearlens.llm.frames import repartition_small_table, utf8_bytes
from wearlens.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from wearlens.llm.mixing import Source, mix_sources
from wearlens.llm.neighbours import nearest_neighbours
from wearlens.llm.pii import pseudonymise
from wearlens.llm.simhash import near_duplicate_groups
from wearlens.llm.substring_dedup import remove_repeated_passages
from wearlens.llm.token_counts import count_tokens
from wearlens.llm.toxicity import fit_toxicity_model, score_toxicity
from wearlens.sources.tables import read_table

log = logging.getLogger(__name__)

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PASSAGE_WORDS = 35
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
QUERY_STRIDE, NEIGHBOURS = 20, 20

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_SETTING = "spark.wearlens.pseudonyms.secret"

EXACT_DUPLICATES_SQL = (
    Path(__file__).with_name("exact_duplicates.sql").read_text(encoding="utf-8")
)
REPEATED_PASSAGES_SQL = (
    Path(__file__).with_name("repeated_passages.sql").read_text(encoding="utf-8")
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(directory, name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned for CPU-bound operators."""
    return repartition_small_table(read_table(spark, data_dir, "documents"))


def rotating_weights(sources: list[Source]) -> dict[Source, float]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return coalesce(crc32(utf8_bytes("doc_id")) % n_folds == fold, lit(False))


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on labelled documents, holding out a quarter for evaluation."""
    return fit_language_model(documents.filter(~_is_in_fold(2, 4)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counted = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    n_bytes = length(utf8_bytes("text")).cast("long")
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counted.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def _pseudonym_key(documents: DataFrame) -> bytes:
    secret = documents.sparkSession.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        log.info(
            "%s is not set: pseudonyms will change whenever the corpus does",
            PSEUDONYM_SECRET_SETTING,
        )
        hash_sums = documents.agg(
            *(
                F.sum(xxhash64(lit(salt), "text").cast("decimal(28)"))
                for salt in range(4)
            )
        )
        secret = " ".join(map(str, hash_sums.first()))
    return hashlib.sha256(secret.encode()).digest()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of the replaced PII.

    The key is derived from ``PSEUDONYM_SECRET_SETTING``. If that is unset, the key is a digest of all original
    texts, so reruns are reproducible and recovering the key requires guessing every replaced value at once.
    """
    documents = read_table(spark, data_dir, "documents")
    masked = pseudonymise(documents, _pseudonym_key(documents))
    return masked.selectExpr(
        "doc_id",
        "pseudonymised_text AS text",
        "size(pii_spans) AS n_replaced",
        "pii_spans",
    )


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and digests of the token ids and the decoded text."""
    tokenized = encode_and_decode(documents, tokenizer_file(BYTE_RANKS, tokenizer_dir))
    derived_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    return tokenized.withColumns(derived_cols).drop("decoded_text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and the decoded text."""
    digests = token_digests(read_documents(spark, data_dir), tokenizer_dir)
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and probability, and whether it was held out from training."""
    documents = read_documents(spark, data_dir)
    predictions = identify_languages(
        documents.select("doc_id", "text"), train_language_model(documents)
    )
    return predictions.select(
        "doc_id",
        _is_in_fold(2, 4).alias("held_out"),
        "lang_pred",
        expr("lang_score AS score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans. A fifth of the labels is held out from training."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, 5))
    )
    scored = score_toxicity(documents, model).withColumn("held_out", _is_in_fold(0, 5))
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
        "toxic_spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and text digest after substring deduplication."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    mix = mix_sources(documents, rotating_weights, BUDGET_SHARE, MAX_COPIES)
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    return mix.documents.join(sources, expr("source <=> name")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )
