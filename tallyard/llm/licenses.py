"""License notice detection using MinHash LSH over sliding windows, with only built-in Spark functions.

Templates are split into pieces, and windows overlap so that every piece-sized span of a document
falls within one window. If a copy preserves the required fraction of a template's shingles in position,
it preserves that fraction of at least one piece. This gives a lower bound on the Jaccard similarity of
that piece and its window, which determines the number of bands. Candidate generation runs in the stage
that scans the documents, so only the words around a match are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import record, explode_records
from tallyard.llm.license_templates import TEMPLATES
from tallyard.llm.sketching import bands_needed
from tallyard.llm.spans import word_shingles
from tallyard.operators.joins import lookup

WORD = r"[\p{L}\p{N}]+"

# Maximum number of template band keys to broadcast at once. Larger indexes take multiple passes.
INDEX_ROWS = 1_000_000


@dataclass(frozen=True)
class BandingConfig:
    """Shingling and LSH settings. A piece that matches in position is missed with probability at most `miss_rate`."""

    shingle_words: int = 2
    piece_shingles: int = 4
    rows_per_band: int = 2
    miss_rate: float = 1e-4

    @property
    def window_shingles(self) -> int:
        """Window length in shingles. The stride is `piece_shingles` words."""
        return 2 * self.piece_shingles - 1

    def shingle(self, position: Column) -> Column:
        """Return an odd 31-bit hash of the shingle at `position` in the `words` column."""
        words = (F.get("words", position + i) for i in range(self.shingle_words))
        return F.shiftrightunsigned(F.hash(*words), 1).bitwiseOR(1).cast("long")

    def keyed(
        self, df: DataFrame, shingle_cols: Sequence[str], num_bands: int
    ) -> DataFrame:
        """Explode each row into one row per band, adding the LSH `key` computed from `shingle_cols`."""
        # Multiplying by an odd number permutes the 32-bit values. Each row of each band has its own factor.
        rng = random.Random(0)
        factor_cols = [f"factor_{row}" for row in range(self.rows_per_band)]
        bands_as_sql = (
            ", ".join(f"{rng.getrandbits(32) | 1}L AS {name}" for name in factor_cols)
            for _ in range(num_bands)
        )
        minhashes = [
            F.least(
                *(
                    (F.col(shingle_col) * F.col(factor_col)).bitwiseAND(0xFFFFFFFF)
                    for shingle_col in shingle_cols
                )
            )
            for factor_col in factor_cols
        ]
        band_key = reduce(
            lambda acc, minhash: F.shiftleft(acc, 64 // len(minhashes)).bitwiseXOR(
                minhash
            ),
            minhashes,
        )
        banded = df.select(
            "*", explode_records(*(F.expr(f"struct({band})") for band in bands_as_sql))
        )
        return banded.select(*df.columns, band_key.alias("key"))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    min_percent: int = 80,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return each row's `doc_id` and `notices` (`start`, `end`, `license`, `containment`), ordered by position.

    Words are lowercased runs of letters and digits; `start` and `end` are zero-based word offsets, with
    `end` exclusive. A notice is a span of roughly a template's length that contains at least `min_percent`
    of its shingles. If several templates match at one position, such as two versions of a license, the best
    match is reported, including ties. Null or empty text has no notices. Duplicate rows and rows with a
    null id each get their own result. Empty input returns no rows; other columns are ignored.
    """
    shingled_templates = _shingle_templates(docs.sparkSession, templates, banding)
    pieces = _split_templates(shingled_templates, banding, min_percent)
    min_similarity_expr = F.min(
        F.col("needed") / (banding.window_shingles + F.col("size") - F.col("needed"))
    )
    min_similarity, num_pieces = pieces.agg(min_similarity_expr, F.count("*")).first()
    num_bands = bands_needed(min_similarity, banding.rows_per_band, banding.miss_rate)
    num_passes = math.ceil(num_pieces * num_bands / INDEX_ROWS)

    keyed_docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    piece_batches = (
        pieces.filter(F.pmod(F.hash("template", "offset"), num_passes) == i)
        for i in range(num_passes)
    )
    regions = reduce(
        DataFrame.union,
        (
            _find_candidate_regions(keyed_docs, batch, banding, num_bands)
            for batch in piece_batches
        ),
    ).distinct()
    notices = _verify_candidates(
        lookup(regions, shingled_templates.drop("words"), "template"),
        banding,
        min_percent,
    )
    joined = lookup(
        keyed_docs.drop("text"), notices, ["doc_id", "text_key"], match_nulls=True
    )
    return joined.select("doc_id", F.coalesce("notices", F.array()).alias("notices"))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0).alias("words")


def _shingle_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], banding: BandingConfig
) -> DataFrame:
    license_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if not license_texts:
        raise ValueError("there are no templates")
    records = (
        record(template=template_id, license=name, text=text)
        for template_id, (name, text) in enumerate(license_texts)
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(explode_records(*records))
        .select("template", "license", _words("text"))
    )
    if short_template := tokenized.filter(
        F.size("words") < banding.shingle_words
    ).first():
        raise ValueError(
            f"a template of {short_template.license} is shorter than a shingle"
        )
    return tokenized.withColumn(
        "shingles", word_shingles(F.col("words"), banding.shingle_words)
    )


def _split_templates(
    shingled_templates: DataFrame, banding: BandingConfig, min_percent: int
) -> DataFrame:
    """Split templates into pieces of nearly equal `size`.

    Short pieces are padded with their last shingle, which does not change their MinHash values.
    """
    num_shingles = F.size("shingles")
    num_pieces = F.ceil(num_shingles / banding.piece_shingles)
    offset, end = (
        F.floor((F.col("piece") + i) * num_shingles / num_pieces).cast("int")
        for i in (0, 1)
    )
    shingle_hashes = [
        banding.shingle(F.least(offset + i, end - 1))
        for i in range(banding.piece_shingles)
    ]
    return shingled_templates.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_pieces - 1))
    ).select(
        "template",
        F.size("words").alias("template_words"),
        F.ceil(num_shingles * (100 - min_percent) / 100).cast("int").alias("leeway"),
        offset.alias("offset"),
        (end - offset).alias("size"),
        F.ceil((end - offset) * min_percent / 100).alias("needed"),
        *(
            shingle_hash.alias(f"part_{i}")
            for i, shingle_hash in enumerate(shingle_hashes)
        ),
    )


def _find_candidate_regions(
    keyed_docs: DataFrame, pieces: DataFrame, banding: BandingConfig, num_bands: int
) -> DataFrame:
    """Return the `region` of words, starting at `first`, around each window that collides with a `template` piece."""
    window_cols = {
        f"held_{i}": banding.shingle(F.col("window") + i)
        for i in range(banding.window_shingles)
    }
    window_starts = F.sequence(
        F.lit(0), F.array_size("words"), F.lit(banding.piece_shingles)
    )
    tokenized = keyed_docs.select("doc_id", "text_key", _words("text"))
    windows = tokenized.withColumn("window", F.explode(window_starts)).withColumns(
        window_cols
    )
    piece_cols = [f"part_{i}" for i in range(banding.piece_shingles)]
    collisions = banding.keyed(windows, list(window_cols), num_bands).join(
        F.broadcast(banding.keyed(pieces, piece_cols, num_bands)), "key"
    )

    overlap = sum(
        ((F.col("size") > i) & F.col(piece_col).isin(*map(F.col, window_cols))).cast(
            "int"
        )
        for i, piece_col in enumerate(piece_cols)
    )
    earliest_start = F.col("window") - F.col("offset")
    start = F.greatest(earliest_start - F.col("leeway"), F.lit(0))
    end = (
        earliest_start
        + banding.window_shingles
        - F.col("size")
        + F.col("template_words")
        + F.col("leeway")
    )
    return collisions.filter(overlap >= F.col("needed")).select(
        "doc_id",
        "text_key",
        "template",
        start.alias("first"),
        F.slice("words", start + 1, end - start).alias("region"),
    )


def _verify_candidates(
    regions: DataFrame, banding: BandingConfig, min_percent: int
) -> DataFrame:
    """Check each region's exact containment of its full template and aggregate `notices` per document."""
    match_count = F.size(
        F.filter("shingles", lambda shingle: F.array_contains("present", shingle))
    )
    match_positions = F.transform(
        "present",
        lambda shingle, i: F.when(
            F.array_contains("shingles", shingle), F.col("first") + i
        ),
    )
    doc_window = Window.partitionBy("doc_id", "text_key").orderBy("start")
    max_containment = F.max("containment").over(
        doc_window.rangeBetween(-banding.shingle_words, banding.shingle_words)
    )
    return (
        regions.withColumn(
            "present", word_shingles(F.col("region"), banding.shingle_words)
        )
        .filter(100 * match_count >= min_percent * F.size("shingles"))
        .select(
            "doc_id",
            "text_key",
            "license",
            F.array_min(match_positions).alias("start"),
            (F.array_max(match_positions) + banding.shingle_words).alias("end"),
            (match_count / F.size("shingles")).alias("containment"),
        )
        .withColumn("best", max_containment)
        .filter("containment = best")
        .groupBy("doc_id", "text_key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "license", "containment"))
            ).alias("notices")
        )
    )
