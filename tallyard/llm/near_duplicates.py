"""Near-duplicate detection using MinHash LSH, exact Jaccard verification and connected components.

Buckets are never expanded into all pairs. Each member is compared with its bucket's hub, and the verified
edges form components, within which more edges would be redundant. Buckets that still span several components
are resolved exactly by prefix filtering on the rarest shingles, so shared boilerplate generates no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import stable_max_by
from tallyard.llm.documents import store, store_with_metrics, make_text_udf
from tallyard.llm.sketching import Sketcher, bands_needed
from tallyard.operators.components import connected_components
from tallyard.operators.dedup import first_per_key
from tallyard.operators.joins import lookup
from tallyard.operators.pairs import JoinSide, tiled_join
from tallyard.storage.scratch import release


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    rows_per_band: int = 6,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and `kept` is true for that id.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct
    n-grams of `shingle_words` words; a shorter text is a single shingle. Two documents share an edge if
    their Jaccard similarity is at least `min_percent` percent. There are no false positives, and the number
    of bands limits the false negative rate to `miss_rate` for pairs exactly at the threshold.

    Null or blank text has no shingles or edges, and a row with a null id has no edges. Both are kept.
    Rows that share an id are treated as one document with the edges of all their texts. Empty input
    returns no rows; other columns are ignored.
    """
    sketcher = Sketcher(
        shingle_words,
        bands_needed(min_percent / 100, rows_per_band, miss_rate),
        rows_per_band,
    )
    summary_udf = make_text_udf(
        sketcher.summaries, "n_shingles long, digest binary, buckets array<long>"
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    summaries = store(
        texts.withColumn("summary", summary_udf("text")).select(
            "doc_id", "text_key", "summary.*"
        )
    )

    # Create one node per distinct shingle set, represented by the document with the smallest id.
    valid_summaries = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_summaries.groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_key", "buckets")).alias("first")
    )
    nodes = store(
        representatives.select(
            F.monotonically_increasing_id().alias("node"), "digest", "first.*"
        )
    )
    copies = lookup(
        valid_summaries.select(F.col("doc_id").alias("other_id"), "digest"),
        nodes,
        "digest",
    )
    components = _find_duplicate_components(
        texts, nodes, copies.select("doc_id", "other_id"), sketcher, min_percent
    )
    release(nodes)

    component_id = F.coalesce("component", "doc_id")
    return lookup(
        summaries.select("doc_id", "n_shingles"), components, "doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all columns, deduplicated by id and text."""
    rows_per_id = (
        near_duplicate_groups(docs, **options).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = store(rows_per_id.filter("NOT kept OR count > 1"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = lookup(rows, duplicate_ids, "doc_id", "left_anti", match_nulls=True)
    repeated_id_rows = lookup(
        rows,
        store(duplicate_ids.filter("kept")),
        "doc_id",
        "left_semi",
        match_nulls=True,
    )
    deduplicated_rows = first_per_key(
        repeated_id_rows,
        ["doc_id", F.sha2("row.text", 256)],
        [F.xxhash64(F.to_json("row"))],
    )
    return unique_rows.union(deduplicated_rows).select("row.*")


def _find_duplicate_components(
    texts: DataFrame,
    nodes: DataFrame,
    copies: DataFrame,
    sketcher: Sketcher,
    min_percent: int,
) -> DataFrame:
    """Return the `component` of each `doc_id` with an edge. Similar nodes that share a bucket are always connected."""
    star_edges = _build_star_edges(nodes)
    candidate_ids = star_edges.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    candidates = nodes.select("node", "doc_id", "text_key").join(candidate_ids, "node")
    candidate_texts = lookup(
        texts, candidates, ["doc_id", "text_key"], "inner"
    ).distinct()
    shingle_set_udf = make_text_udf(sketcher.shingle_sets, "array<long>")
    sets = store(
        candidate_texts.select(
            "node", "doc_id", shingle_set_udf("text").alias("shingles")
        )
    )

    components = _components_from_edges(
        _verified(
            star_edges.select("node", "other").distinct(), sets, min_percent
        ).union(copies)
    )
    component_id = F.coalesce("component", "doc_id").alias("part")
    members = lookup(
        star_edges,
        lookup(sets, components, "doc_id").select("node", component_id),
        "node",
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg((F.min("part") < F.max("part")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        lookup(members, unresolved_buckets, "bucket", "left_semi")
        .select("node", "part")
        .distinct()
    )
    unresolved_nodes, metrics = store_with_metrics(unresolved_nodes, count=F.count("*"))
    if metrics["count"]:
        prefix_index = store(
            _build_prefix_index(sets.join(unresolved_nodes, "node"), min_percent)
        )
        components = _components_from_edges(
            _verified(
                _cross_component_candidates(prefix_index), sets, min_percent
            ).union(components)
        )
        release(prefix_index)
    release(star_edges, sets, unresolved_nodes)
    return components


def _components_from_edges(edges: DataFrame) -> DataFrame:
    stored_edges = store(edges)
    components = store(
        connected_components(stored_edges, *edges.columns).toDF("doc_id", "component")
    )
    release(stored_edges)
    return components


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from each `node` in a shared `bucket` to that bucket's hub, `other`.

    The hub is the member whose shared buckets have the largest total size. Among edited copies of a
    document, this is the one closest to the original, and so similar to the most members.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    weight = F.sum("count").over(Window.partitionBy("node")).alias("weight")
    weighted_members = store(
        lookup(members, bucket_sizes, "bucket", "inner").select(
            "bucket", "node", weight
        )
    )
    hubs = weighted_members.groupBy("bucket").agg(
        stable_max_by("node", "weight").alias("other")
    )
    star_edges = store(
        lookup(weighted_members.drop("weight"), hubs, "bucket").filter("node != other")
    )
    release(weighted_members)
    return star_edges


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the document ids of the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    other_sets = sets.toDF("other", "other_id", "other_shingles")
    joined = lookup(lookup(pairs, sets, "node", "inner"), other_sets, "other", "inner")
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("doc_id", "other_id")


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Index each set's rarest shingles, using prefixes long enough to overlap for any two similar sets.

    In rarest-first order, the overlap of two sets is at most the number of shingles from their first
    shared one onward. `reach` is the largest size of the other set at which that overlap meets the threshold.
    """
    postings = sets.select(
        "node",
        "part",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    max_overlap = F.row_number().over(frequency_window).cast("long")
    max_other_size = F.floor(max_overlap * (100 + min_percent) / min_percent) - F.col(
        "size"
    )
    return (
        lookup(postings, shingle_counts, "shingle", "inner")
        .select("shingle", "node", "part", "size", max_other_size.alias("reach"))
        .filter(100 * F.col("reach") >= min_percent * F.col("size").cast("long"))
    )


def _cross_component_candidates(prefix_index: DataFrame) -> DataFrame:
    """Return cross-component (`node`, `other`) pairs that share a prefix shingle and satisfy both `reach` bounds."""
    size_bounds = prefix_index.groupBy("shingle").agg(
        F.min("size").alias("least"), F.max("reach").alias("farthest")
    )
    pruned_index = lookup(prefix_index, size_bounds, "shingle").filter(
        "reach >= least AND size <= farthest"
    )
    component_counts = pruned_index.groupBy("shingle", "part").agg(
        F.count("*").alias("members")
    )
    # Exclude each shingle's largest component from the probe side to avoid joining it with itself.
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(F.struct("members", "part"))["part"].alias("largest"),
        (F.sum("members") - F.max("members")).alias("asking"),
        F.sum("members").alias("answering"),
    )
    postings = store(
        lookup(
            pruned_index.select(*prefix_index.columns),
            shingle_stats.filter("asking > 0"),
            "shingle",
            "inner",
        )
    )
    probe_side = postings.filter("part != largest").drop("largest")
    index_side = postings.withColumnsRenamed(
        {
            "node": "other",
            "part": "other_part",
            "size": "other_size",
            "reach": "other_reach",
        }
    )
    return (
        tiled_join(
            JoinSide(probe_side, "node", "asking"),
            JoinSide(index_side, "other", "answering"),
            ["shingle"],
        )
        .filter(
            "(other_part = largest OR part < other_part) AND size <= other_reach AND other_size <= reach"
        )
        .select("node", "other")
        .distinct()
    )
