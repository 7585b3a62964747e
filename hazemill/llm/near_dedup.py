"""Near-duplicate clustering by weighted Jaccard similarity of word shingles, using BagMinHash.

Two documents are linked if their signatures share an LSH band and the exact similarity of their
shingle bags meets the threshold. Clusters are the connected components of these links. Candidate
pairs are never materialized, and identical bags are collapsed into one node. Overlapping band
buckets are merged into candidate groups, so each text is shuffled about once rather than once per
band, and each task returns only a spanning forest of the links it verifies.

Words are lowercased and split on ASCII whitespace. A text shorter than the shingle size forms a
single shingle, so all texts without words, including nulls, form one cluster. Each cluster keeps
the document with the smallest ID, and exactly one copy if that row is duplicated. See `documents`
for other edge cases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hazemill.llm.arrays import to_binary_array, to_list_array, run_offsets
from hazemill.llm.bag_minhash import (
    Bags,
    compute_band_keys,
    pairwise_intersection_sizes,
    compute_signatures,
)
from hazemill.llm.batches import Columns, map_chunks, map_groups
from hazemill.llm.bloom import bloom_filter_join
from hazemill.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    pack_original_row,
    explode_with_kept_flag,
    exclude_documents,
)
from hazemill.llm.tables import working_tables
from hazemill.operators.components import connected_components, relabel_nodes
from hazemill.sources.scratch import WorkingTables, materialize

SIGNATURE_CHUNK_BYTES = 1 << 18
SHINGLES_PER_LOAD_UNIT = 512
PIVOT_SAMPLE_DIVISOR = 32


@dataclass(frozen=True)
class NearDedupSettings:
    """Shingling, LSH and blocking settings for near-duplicate detection.

    With 32 bands of 5 rows, the false negative rate at similarity 0.8 is about three in a million.
    Each task compares at most about two blocks of `block_docs` documents, or fewer if they are
    long. The block size does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    block_docs: int = 1024


def find_near_duplicate_clusters(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (smallest ID in its cluster), `class_size` and `kept`."""
    rows = explode_with_kept_flag(_cluster_documents(docs, settings), col("leads"))
    return rows.select("doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all input columns."""
    clustered = _cluster_documents(docs, settings)
    single_copy_rows = exclude_documents(
        docs, clustered.filter("NOT leads OR copies > 1")
    )
    multi_copy_docs = clustered.filter("leads AND copies > 1")
    if multi_copy_docs.isEmpty():
        return single_copy_rows
    multi_copy_rows = bloom_filter_join(
        with_document_key(docs, pack_original_row()),
        multi_copy_docs,
        DOCUMENT_KEY,
        "left_semi",
    )
    return single_copy_rows.union(
        multi_copy_rows.select(*DOCUMENT_KEY, "row")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each document's key, number of `copies`, cluster and representative flag (`leads`)."""
    with working_tables(docs.sparkSession) as work:
        schema = "doc_id long, doc long, version long, bag binary, load double, bands array<long>"
        compute_minhash = partial(_compute_minhash_columns, settings=settings)
        signatures = work.store(
            map_chunks(
                with_document_key(docs),
                compute_minhash,
                schema,
                max_bytes=SIGNATURE_CHUNK_BYTES,
            ).withColumn("node", monotonically_increasing_id())
        )
        distinct_bags = work.store(
            signatures.groupBy("bag").agg(F.min("node").alias("node"))
        )
        nodes = work.store(signatures.join(distinct_bags, "node", "left_semi"))
        members = work.store(_assign_candidate_groups(nodes, work))
        candidate_nodes = work.store(nodes.join(members, "node", "left_semi"))
        texts = work.store(
            bloom_filter_join(with_document_key(docs), candidate_nodes, DOCUMENT_KEY)
            .dropDuplicates(DOCUMENT_KEY)
            .select("node", "bands", "text")
        )
        components = _link_candidates(members, texts, settings, work)
        documents = work.store(
            signatures.join(
                relabel_nodes(distinct_bags, components, "node").toDF("bag", "class"),
                "bag",
            )
            .groupBy(*DOCUMENT_KEY, "class")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        clusters = work.store(
            documents.groupBy("class").agg(
                F.min("doc_id").alias("class_id"),
                F.sum("copies").alias("class_size"),
                F.min(struct(*DOCUMENT_KEY)).alias("leader"),
            )
        )
        is_representative = struct(*DOCUMENT_KEY) == col("leader")
        return materialize(
            documents.join(clusters, "class").withColumn("leads", is_representative)
        )


def _compute_minhash_columns(
    chunk: pa.RecordBatch, settings: NearDedupSettings
) -> Columns:
    bags = Bags.of_texts(chunk["text"], settings.shingle_words)
    row_offsets = np.arange(len(chunk) + 1)
    band_keys = compute_band_keys(
        compute_signatures(bags, settings.bands * settings.rows_per_band),
        settings.bands,
    )
    return [
        *chunk.select(["doc_id", *DOCUMENT_KEY]).columns,
        to_binary_array(bags.fingerprints().ravel(), 2 * row_offsets),
        np.maximum(np.diff(bags.offsets) / SHINGLES_PER_LOAD_UNIT, 1),
        to_list_array(band_keys.ravel(), settings.bands * row_offsets),
    ]


def _assign_candidate_groups(nodes: DataFrame, work: WorkingTables) -> DataFrame:
    """Assign nodes to candidate groups so that all nodes in a band bucket share a group.

    Returns `home` (the group ID), `node` and `load`. A bucket's group ID is the smallest node that
    shares any bucket with that bucket's own smallest node.
    """
    band_entries = nodes.select("node", "load", explode("bands").alias("band"))
    buckets = band_entries.groupBy("band").agg(
        F.min("node").alias("lowest"), count("*").alias("n")
    )
    shared_buckets = work.store(buckets.filter("n > 1").drop("n"))
    neighbours = work.store(
        bloom_filter_join(band_entries, shared_buckets, ["band"])
        .drop("band")
        .distinct()
    )
    group_ids = work.store(
        neighbours.groupBy("node").agg(F.min("lowest")).toDF("lowest", "home")
    )
    return (
        neighbours.join(group_ids, "lowest").select("home", "node", "load").distinct()
    )


def _link_candidates(
    members: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
    work: WorkingTables,
) -> DataFrame:
    """Verify candidates and return the `component` of every linked `node`.

    Oversized groups are hash-partitioned into blocks. A small sample of pivot nodes is replicated
    to every block, which connects most of a large cluster in linear time. Only the residual nodes
    outside the group's largest component must then be compared against every block.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        find_edges = partial(_find_spanning_edges, settings=settings)
        return map_groups(
            tiles.join(texts, "node"), "tile", find_edges, "a long, b long", ["node"]
        )

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("home").agg(
            ceil(F.sum("load") / settings.block_docs).alias(output_col)
        )

    oversized_groups = work.store(count_blocks(members, "blocks").filter("blocks > 1"))
    members_with_blocks = members.join(oversized_groups, "home", "left").fillna(
        {"blocks": 1}
    )
    is_pivot = pmod(xxhash64("node", "home"), col("blocks") * PIVOT_SAMPLE_DIVISOR) == 0
    target_blocks = when(is_pivot, _all_blocks("blocks")).otherwise(
        _assigned_block("blocks")
    )
    components = _merge_stars(
        verify_tiles(_assign_tiles(members_with_blocks, target_blocks, array(lit(0)))),
        work,
    )
    if oversized_groups.isEmpty():
        return components

    labelled = members.join(oversized_groups, "home").withColumn(
        "component", col("node")
    )
    labelled = work.store(relabel_nodes(labelled, components, "component"))
    component_sizes = labelled.groupBy("home", "component").count()
    largest_components = work.store(
        component_sizes.groupBy("home").agg(
            max_by("component", "count").alias("component")
        )
    )
    residual_nodes = work.store(
        labelled.join(largest_components, ["home", "component"], "left_anti")
    )
    block_counts = work.store(count_blocks(residual_nodes, "stray_blocks"))
    residual_tiles = _assign_tiles(
        residual_nodes.join(block_counts, "home"),
        _all_blocks("blocks"),
        _assigned_block("stray_blocks"),
    )
    member_tiles = _assign_tiles(
        labelled.join(block_counts, "home"),
        _assigned_block("blocks"),
        _all_blocks("stray_blocks"),
    )
    return _merge_stars(
        verify_tiles(residual_tiles.union(member_tiles).distinct()).union(components),
        work,
    )


def _assigned_block(block_count_col: str) -> Column:
    return array(pmod(xxhash64("node"), block_count_col))


def _all_blocks(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _assign_tiles(
    members: DataFrame, row_blocks: Column, column_blocks: Column
) -> DataFrame:
    return (
        members.withColumn("row", explode(row_blocks))
        .withColumn("column", explode(column_blocks))
        .select(xxhash64("home", "row", "column").alias("tile"), "node")
    )


def _merge_stars(star_edges: DataFrame, work: WorkingTables) -> DataFrame:
    """Merge overlapping star graphs into connected components.

    Each edge points from a node `a` to a centre `b` with a smaller ID. Few stars overlap, so only
    the edges bridging their centres go through `connected_components`.
    """
    star_edges = work.store(star_edges)
    centres = star_edges.union(star_edges.select("b", "b").distinct()).toDF("node", "a")
    min_centres = work.store(centres.groupBy("node").agg(F.min("a").alias("b")))
    bridge_edges = work.store(
        centres.join(min_centres, "node").filter("a != b").select("a", "b").distinct()
    )
    merged = relabel_nodes(min_centres, connected_components(bridge_edges), "b")
    return work.store(merged.toDF("node", "component"))


def _find_spanning_edges(
    tiles: pa.RecordBatch, settings: NearDedupSettings
) -> Iterator[Columns]:
    """Verify links within each tile and yield edges from nodes to their component's smallest node."""
    bags = Bags.of_texts(tiles["text"], settings.shingle_words)
    shingles = bags.as_sets()
    nodes = tiles["node"].to_numpy()
    bands = tiles["bands"].flatten().to_numpy().reshape(-1, settings.bands)
    centres = nodes.copy()
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy()).tolist()):
        sizes = np.diff(bags.offsets[start : end + 1]).astype(np.int32)
        intersections = pairwise_intersection_sizes(
            shingles[bags.offsets[start] : bags.offsets[end]], sizes
        )
        adjacency = (
            intersections / (sizes[:, None] + sizes - intersections)
            >= settings.threshold
        )
        adjacency &= (
            pairwise_intersection_sizes(
                bands[start:end].ravel(), np.full(end - start, settings.bands)
            )
            > 0
        )
        centres[start:end] = nodes[start + _label_components(adjacency)]
    yield [nodes[centres != nodes], centres[centres != nodes]]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = root = unvisited.argmax(keepdims=True)
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
