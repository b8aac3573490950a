"""Corpus jobs. Each reads `documents.parquet` from `data_dir`; some also read its `labels` or `benchmark` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.decontamination import find_contamination
from tallyard.llm.documents import read_table
from tallyard.llm.fingerprints import Fingerprinter
from tallyard.llm.language import train_language_model
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.masked_lm import train_masked_model
from tallyard.llm.near_duplicates import near_duplicate_groups
from tallyard.llm.packing import SequenceCapacity, pack
from tallyard.llm.quality import train_quality_model
from tallyard.llm.repeated_spans import remove_repeated_spans
from tallyard.llm.secret_scan import (
    SECRET_KINDS,
    samples_from_corpus,
    secret_spans,
    train_randomness_model,
)
from tallyard.llm.tokenizing import tokenize_pieces


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document names or quotes, with the containment score of its best-matching notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.size("notices").cast("long").alias("n_notices"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("containment"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality. Labels in the `held_out` fold (one of five) are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out, model.assess("text")["score"].alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    pattern_kinds = SECRET_KINDS[:-1]
    model = train_randomness_model(samples_from_corpus(docs))
    return docs.select("doc_id", secret_spans("text", model).alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` fold (one of three) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    prediction = train_language_model(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id",
        held_out,
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeated spans of 35 or more words, and hash the remaining text."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    capacity = SequenceCapacity(tokens=2048)
    pieces = tokenize_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file,
        max_tokens=capacity.tokens,
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sketch, for comparison with a text or corpus of any size."""
    sketch = Fingerprinter().sketch("text").alias("sketch")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", sketch)
        .select("doc_id", "sketch.*")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return train_masked_model(docs).score(docs)
