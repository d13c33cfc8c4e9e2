"""Pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's output. Results are written to Parquet and read back, so losing an executor
only requires recomputing part of one stage. Every stage except the last returns rows from its input with the schema
unchanged. The first stage drops null and empty texts, and the second drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from wearlens.llm import queries
from wearlens.llm.exact_dedup import drop_exact_duplicates
from wearlens.llm.language_id import filter_by_language_score
from wearlens.llm.mixing import sample_mix
from wearlens.llm.simhash import drop_near_duplicates
from wearlens.runtime import resolve_output_dir


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on the labels, then drop documents with no letters or a low language score."""
    return filter_by_language_score(docs, queries.train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per connected component."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document zero, one or two times."""
    return sample_mix(
        docs,
        queries.rotating_weights,
        budget_share=queries.BUDGET_SHARE,
        max_copies=queries.MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no ids."""
    return queries.token_digests(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to a new directory named after its stage."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = queries.read_documents(spark, data_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
