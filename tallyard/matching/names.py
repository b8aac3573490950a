"""Fuzzy name matching to find potential duplicate suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero
from tallyard.operators.joins import lookup
from tallyard.operators.pairs import JoinSide, tiled_join
from tallyard.storage.scratch import materialize

# Legal form abbreviations, treated as stop words because they do not identify a company.
LEGAL_FORMS = ("ооо", "ао", "пао", "зао", "нпо")

# Shorter names produce too many false positives at edit distance 1.
MIN_NORMALIZED_NAME_LENGTH = 6


def normalize_name(name_col: str) -> Column:
    """Lowercase a name, remove legal forms, and keep only letters and digits."""
    tokens = F.regexp_extract_all(F.lower(name_col), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_join(F.filter(tokens, lambda token: ~token.isin(*LEGAL_FORMS)), "")


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _hash_deletion_variants(distinct_names: DataFrame) -> DataFrame:
    """Hash each normalized name and all of its single-character deletion variants.

    `remainder` is the hash with the character at index `cut` deleted, or of the full name if `cut` is null.
    A string's hash is the XOR of its (character, position) hashes. Cumulative XORs yield all variants
    in one pass, so the cost stays linear even for names with thousands of characters.
    """
    char, position = F.col("letter"), F.col("place")
    position_window = Window.partitionBy("spelling").orderBy(position)

    def cumulative_xor(frame_end: int, offset: int) -> Column:
        xor_hash = F.bit_xor(
            F.when(char.isNotNull(), F.xxhash64(char, position + offset))
        )
        return coalesce_zero(
            xor_hash.over(
                position_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
        )

    prefix_hash = cumulative_xor(-1, offset=0)
    suffix_hash = cumulative_xor(Window.unboundedFollowing, offset=-1).bitwiseXOR(
        cumulative_xor(Window.currentRow, offset=-1)
    )
    # Append a null sentinel; deleting it yields the hash of the full name.
    chars = F.posexplode(F.concat(F.split("core", ""), F.array(F.lit(None)))).alias(
        "place", "letter"
    )
    return distinct_names.select("spelling", "holders", chars).select(
        "spelling",
        "holders",
        F.when(char.isNotNull(), position).alias("cut"),
        prefix_hash.bitwiseXOR(suffix_hash).alias("remainder"),
    )


def _match_within_one_edit(distinct_names: DataFrame) -> DataFrame:
    """Return name pairs at edit distance 1, plus a self-pair for each name shared by multiple suppliers.

    Two distinct names are at edit distance 1 if and only if deleting the same position from both makes
    them equal, or deleting one character from the longer gives the shorter. The number of distinct names
    that can share a deletion variant is bounded by the alphabet size, not the table size.
    """
    variants = _hash_deletion_variants(distinct_names)
    wildcard_position = F.lit(-1)
    join_position = F.coalesce("cut", wildcard_position)
    # Deleting any character of a repeated run gives the same variant. Deduplicate so a full name matches it once.
    variant_index = (
        variants.withColumn(
            "place", F.explode(F.array(join_position, wildcard_position))
        )
        .groupBy("spelling", "holders", "remainder", "place")
        .agg(F.min("cut").alias("cut"))
    )
    is_exact_match = F.expr(
        "cut_a IS NULL AND spelling_a = spelling_b AND holders_a > 1"
    )
    is_insertion = F.expr("cut_a IS NULL AND cut_b IS NOT NULL")
    is_substitution = F.expr("cut_a = cut_b AND spelling_a < spelling_b")
    return (
        _suffix_columns(variants.withColumn("place", join_position), "a")
        .join(
            _suffix_columns(variant_index, "b").hint("merge"),
            F.expr("remainder_a = remainder_b AND place_a = place_b"),
        )
        .filter(is_exact_match | is_insertion | is_substitution)
        .select("spelling_a", "spelling_b", "holders_a", "holders_b", "cut_a", "cut_b")
    )


def _build_join_side(
    supplier_names: DataFrame, name_pairs: DataFrame, side: str
) -> JoinSide:
    """Join suppliers to one side of `name_pairs`, adding the matched deletion variant as `form`."""
    normalized_name = F.col(f"core_{side}")
    deletion_index = F.col(f"cut_{side}")
    matched = lookup(
        _suffix_columns(supplier_names, side), name_pairs, f"spelling_{side}", "inner"
    )
    matched = matched.withColumn(
        f"form_{side}",
        F.coalesce(
            F.overlay(normalized_name, F.lit(""), deletion_index + 1, 1),
            normalized_name,
        ),
    )
    return JoinSide(
        matched.drop(normalized_name, "cut_a", "cut_b"),
        f"supplier_{side}",
        f"holders_{side}",
    )


def find_similar_names(suppliers: DataFrame) -> DataFrame:
    """Return all supplier pairs whose normalized names have a Levenshtein distance of at most 1.

    Distinct names are matched first, and only the matches are expanded into supplier pairs.
    """
    supplier_names = materialize(
        suppliers.dropna(subset=["supplier_id", "supplier_name"])
        .select(
            F.col("supplier_id").alias("supplier"),
            "inn",
            normalize_name("supplier_name").alias("core"),
        )
        .filter(F.length("core") >= MIN_NORMALIZED_NAME_LENGTH)
        .withColumn("spelling", F.unhex(F.sha2("core", 224)))
    )
    name_pairs = materialize(
        _match_within_one_edit(
            supplier_names.groupBy("spelling", "core").agg(
                F.count("*").alias("holders")
            )
        )
    )
    return (
        tiled_join(
            _build_join_side(supplier_names, name_pairs, "a"),
            _build_join_side(supplier_names, name_pairs, "b"),
            ["spelling_a", "spelling_b"],
        )
        # Drop false matches caused by hash collisions.
        .filter("form_a = form_b")
        .filter("spelling_a <> spelling_b OR supplier_a < supplier_b")
        .select(
            F.least("supplier_a", "supplier_b").alias("supplier_a"),
            F.greatest("supplier_a", "supplier_b").alias("supplier_b"),
            F.expr("int(spelling_a <> spelling_b)").alias("distance"),
            F.expr("(inn_a = inn_b) IS TRUE").alias("same_inn"),
        )
    )
