"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from featureloom.llm.components import connected_components
from featureloom.llm.link_counts import count_links
from featureloom.llm.neighbourhoods import assign_initial_regions
from featureloom.llm.shingles import shingle_set
from featureloom.llm.steps import WORD, broadcast_if_small, stored, text_bytes
from featureloom.llm.voronoi_join import join_regions

# Link counting uses matrix multiplication, so its tasks fit this many times a join task's texts.
_COUNTING_SCALE = 10


def _digest(text: Column) -> Column:
    return unhex(sha2(text_bytes(text), 256))


def find_near_duplicates(
    documents: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    task_texts: int = 200,
    task_shingles: int = 2_000_000,
    with_links: bool = False,
) -> DataFrame:
    """Find clusters of documents connected by a Jaccard similarity of at least `min_similarity`.

    Returns one row per distinct text in a cluster of two or more rows: its SHA-256 `digest`, the
    `component_id` (the cluster's minimum doc_id), and `first`, which flags that document's text.
    Exact duplicates are deduplicated before the join. `task_texts` and `task_shingles` are
    approximate limits on the texts and shingles per join task; neither affects the result.

    `with_links` adds `n_links`: the number of other rows, including exact duplicates, that meet
    the threshold against a row with this text. Unlike clustering, this requires an all-pairs
    comparison of the near-duplicates.

    Null texts and texts without words are never linked, even to identical ones. Repeated rows count
    as duplicates. Rows that share an id are matched on their own texts. Null ids are ignored when
    choosing the minimum. Empty input returns no rows. Other columns are not read.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must lie above 0 and be at most 1")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    texts = documents.filter(col("text").rlike(WORD)).select(
        "doc_id",
        xxhash64("text").alias("tag"),
        _digest(col("text")).alias("digest"),
        text_bytes("text").alias("text"),
    )
    regions = assign_initial_regions(
        texts.select("tag", "text"), threshold, shingle_words
    )

    # Node ids are assigned as the table is written, so they stay stable if an executor is lost.
    sets = texts.join(broadcast_if_small(regions.select("tag")), "tag", "left_semi")
    sets = sets.dropDuplicates(["digest"]).select(
        "digest", "tag", shingle_set(col("text"), shingle_words).alias("shingles")
    )
    shingle_load = size("shingles") / task_shingles
    load = greatest(shingle_load, lit(1 / task_texts))
    sets = stored(
        sets.withColumns({"node": monotonically_increasing_id(), "load": load}), "sets"
    )
    members = stored(
        regions.join(sets.select("tag", "node", "load"), "tag").drop("tag"), "members"
    )
    roots = connected_components(join_regions(members, sets, threshold))

    nodes = sets.select("digest", "node").join(roots, "node", "left")
    nodes = nodes.select("digest", "node", coalesce("root", "node").alias("root"))
    deduped = texts.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    deduped = deduped.join(nodes, "digest", "left").filter(
        col("root").isNotNull() | (col("n") > 1)
    )
    deduped = deduped.withColumn(
        "class", coalesce(col("root").cast("string"), F.hex("digest"))
    )
    deduped = stored(deduped, "distinct-texts")

    if with_links:
        load = greatest(shingle_load, lit(1 / (_COUNTING_SCALE * task_texts)))
        weighted = sets.select("node", load.alias("load")).join(
            deduped.select("node", "root", col("n").alias("copies")), "node"
        )
        # Links never cross clusters, so each cluster within a region is counted independently.
        weighted = members.select("region", "node").join(weighted, "node")
        weighted = weighted.withColumn("region", xxhash64("region", "root"))
        link_counts = stored(count_links(weighted, sets, threshold), "link-counts")
        link_counts = link_counts.join(sets.select("node", "digest"), "node").drop(
            "node"
        )
        deduped = deduped.join(link_counts, "digest", "left")
        deduped = deduped.withColumn("n_links", zeroifnull("n_links") + col("n") - 1)

    canonical = F.min(struct(col("doc_id").isNull().alias("no_id"), "doc_id", "digest"))
    clusters = deduped.groupBy("class").agg(
        canonical.alias("least"), F.sum("n").alias("n_rows")
    )
    clusters = stored(clusters.filter(col("n_rows") > 1), "classes")
    duplicates = deduped.join(clusters, "class").select(
        "digest",
        col("least.doc_id").alias("component_id"),
        (col("digest") == col("least.digest")).alias("first"),
        *(["n_links"] if with_links else []),
    )
    return stored(duplicates, "near-duplicates")


def label_components(
    documents: DataFrame, clusters: DataFrame, shingle_words: int = 5
) -> DataFrame:
    """Return doc_id, `n_shingles` and `component_id` per row; unclustered rows use their own id.

    Also returns `n_links` if the clusters were computed using `with_links`.
    """
    link_cols = (
        [zeroifnull("n_links").alias("n_links")]
        if "n_links" in clusters.columns
        else []
    )
    hashed_docs = documents.select(
        "doc_id",
        _digest(col("text")).alias("digest"),
        size(shingle_set(text_bytes("text"), shingle_words))
        .cast("long")
        .alias("n_shingles"),
    )
    return hashed_docs.join(broadcast_if_small(clusters), "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        *link_cols,
    )


def drop_near_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the row with the minimum id per cluster and all unclustered rows, columns unchanged."""
    hashed_docs = documents.select(
        struct("*").alias("row"), "doc_id", _digest(col("text")).alias("digest")
    )
    clusters = broadcast_if_small(clusters)
    unclustered = hashed_docs.join(clusters, "digest", "left_anti")
    canonical = hashed_docs.join(clusters.filter("first"), "digest")
    canonical = canonical.filter(col("doc_id").eqNullSafe(col("component_id")))
    return unclustered.select("row.*").union(
        canonical.dropDuplicates(["digest"]).select("row.*")
    )
