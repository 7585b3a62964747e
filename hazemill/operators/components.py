"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node merges into the node with the lowest hash among itself and its neighbours. This removes a
constant fraction of the nodes in expectation, so even a long chain needs only O(log n) iterations,
and each iteration runs on a smaller graph than the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hazemill.sources.scratch import WorkingTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a representative of its `component`.

    `edges` is read several times and should be materialised.
    """
    if edges.isEmpty():
        return _choose_merge_targets(edges, seed=0).limit(0)
    with WorkingTables() as scratch:
        mappings, previous_edges = [], []
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.store(_choose_merge_targets(edges, seed=len(mappings)))
            )
            edges = scratch.store(_contract_edges(edges, mappings[-1]))
            scratch.release(*previous_edges)
            previous_edges = [edges]
        labels = reduce(
            lambda acc, mapping: relabel_nodes(mapping, acc, "component"),
            mappings[::-1],
        )
        return materialize(labels)


def relabel_nodes(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in `columns` with their component label. Unmatched ids are unchanged."""
    for column in columns:
        joined = df.join(components.toDF(column, "label"), column, "left")
        df = joined.withColumn(column, coalesce("label", column)).select(*df.columns)
    return df


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(*map(hash_priority, "ab")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["id"].alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    contracted = relabel_nodes(edges, targets, "a", "b").filter(col("a") != col("b"))
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
