"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <new output folder>

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves the input columns, including any extra ones. Texts are never truncated, and every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.documents import read_table, store
from tallyard.llm.language import filter_by_language, train_language_model
from tallyard.llm.near_duplicates import drop_near_duplicates
from tallyard.llm.packing import pack
from tallyard.llm.secret_scan import (
    redact_secrets,
    samples_from_corpus,
    train_randomness_model,
)
from tallyard.llm.tokenizing import tokenize_pieces
from tallyard.session import build_session
from tallyard.storage.scratch import release


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop documents it cannot classify confidently.

    Null texts and texts without letters are dropped. A document's own `lang`, even if null or wrong,
    is ignored when classifying it.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have at least 80% similarity.

    Keeps the lowest id in each cluster and one copy of duplicate rows. Rows with no id or no words
    are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. Keeps all rows and preserves nulls."""
    model = train_randomness_model(samples_from_corpus(docs))
    return docs.withColumn("text", redact_secrets("text", model)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    Each input row is treated as a document. A null text yields only the end-of-document token.
    """
    return pack(tokenize_pieces(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(out_dir)
