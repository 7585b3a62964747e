"""Segment words into SentencePiece ids using DataFrame operations and Viterbi decoding.

Every substring up to the maximum piece length is joined to the piece table. The matches form the
edges of the word's lattice, and a higher-order aggregate tracks the best path to each position.

A unigram model scores a path by summing its piece scores. A BPE model's scores are only merge
ranks, so maximizing their sum does not give its segmentation. Instead, the only valid path is the
one where no merge across the boundary of two adjacent pieces would have been applied first
(Berglund and van der Merwe, 2023), so all other transitions get infinite cost. These
cross-boundary merges are edges of the same lattice.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from hazemill.llm.piece_model import PIECES_SCHEMA, PieceModel
from hazemill.llm.tables import broadcast_if_small
from hazemill.sources.scratch import materialize

WORDS_PER_TASK = 20_000
UNKNOWN_PENALTY = 10.0


def with_piece_ids(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column to a materialized DataFrame of distinct, non-empty `word` values.

    Words are repartitioned before the explode, so grouping their edges needs no further shuffle.
    The edge struct is built inside a generator so that it uses codegen; inside the aggregate, its
    fields would be interpreted.
    """
    spark = words.sparkSession
    pieces = materialize(spark.createDataFrame(model.pieces, PIECES_SCHEMA).coalesce(1))
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    unknown_score = pc.min(model.pieces["score"]).as_py() - UNKNOWN_PENALTY
    n_partitions = max(
        words.count() // WORDS_PER_TASK, spark.sparkContext.defaultParallelism
    )

    start, end = col("start"), col("end")
    edge = struct(
        end,
        start,
        (end - start == 1).alias("single"),
        "id",
        coalesce("score", lit(unknown_score)).alias("score"),
        "rank",
        when(col("split") > 0, start + col("split")).otherwise(-1).alias("border"),
        "prefix_lives",
        "suffix_lives",
    )
    lattices = (
        words.repartition(n_partitions, "word")
        .sortWithinPartitions("word")
        .withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start",
            explode(sequence(greatest(end - max_piece_length, lit(0)), end - 1)),
        )
        .withColumn("piece", substr("word", start + 1, end - start))
        .join(broadcast_if_small(pieces), "piece", "left")
        .filter(col("id").isNotNull() | (end - start == 1))
        .select(*words.columns, explode(array(edge)).alias("edge"))
        .groupBy(*words.columns)
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )
    ids = _viterbi(col("word"), col("edges"), model.first_byte_id)
    return lattices.select(*words.columns, ids.alias("ids"))


def _viterbi(word: Column, edges: Column, first_byte_id: int) -> Column:
    """Return the piece ids along the best path. `edges` must be sorted by end, then start."""

    def make_state(score: Column, edge_idx: Column) -> Column:
        return struct(score.alias("score"), edge_idx.alias("edge"))

    def relax_edge(states: Column, edge_idx: Column) -> Column:
        edge = edges[edge_idx]
        prev_state = states[edge["start"]]
        score = prev_state["score"] + edge["score"]
        is_allowed = edge["single"] | ~_has_earlier_merge(
            edges, prev_state["edge"], edge_idx
        )
        appended = when(
            is_allowed, array_append(states, make_state(score, edge_idx))
        ).otherwise(states)
        replaced = array_append(
            F.slice(states, 1, edge["end"]), make_state(score, edge_idx)
        )
        return (
            when(size(states) == edge["end"], appended)
            .when(score > states[edge["end"]]["score"], replaced)
            .otherwise(states)
        )

    def get_piece_ids(edge_idx: Column) -> Column:
        edge = edges[edge_idx]
        hex_bytes = regexp_extract_all(
            F.hex(word.substr(edge["end"], lit(1))), lit(".."), 0
        )
        byte_fallback_ids = transform(
            hex_bytes, lambda x: conv(x, 16, 10).cast("int") + first_byte_id
        )
        return when(edge["id"].isNull(), byte_fallback_ids).otherwise(
            array_repeat(edge["id"], 1)
        )

    def backtrack(states: Column) -> Column:
        def prepend_predecessor(path: Column, state: Column) -> Column:
            prev_edge_idx = states[edges[path[0]]["start"]]["edge"]
            return when(
                state["edge"] == path[0], array_prepend(path, prev_edge_idx)
            ).otherwise(path)

        reversed_states = reverse(F.filter(states, lambda state: state["edge"] >= 0))
        path = aggregate(
            reversed_states, array(element_at(states, -1)["edge"]), prepend_predecessor
        )
        return flatten(
            transform(F.filter(path, lambda edge_idx: edge_idx >= 0), get_piece_ids)
        )

    edge_indices = sequence(lit(0), size(edges) - 1)
    return aggregate(
        edge_indices, array(make_state(lit(0.0), lit(-1))), relax_edge, backtrack
    )


def _has_earlier_merge(edges: Column, left_idx: Column, right_idx: Column) -> Column:
    """Check whether a merge across two adjacent edges would preempt their own internal merges.

    Such a merge always sorts between the two edges. On equal ranks, the leftmost merge applies first.
    """

    def applies_first(merge: Column) -> Column:
        suffix_merge_rank = get(
            edges[left_idx]["suffix_lives"], merge["border"] - merge["start"] - 1
        )
        prefix_merge_rank = get(
            edges[right_idx]["prefix_lives"], merge["end"] - merge["border"] - 1
        )
        crosses_boundary = merge["border"] == edges[right_idx]["start"]
        return (
            crosses_boundary
            & (merge["rank"] < suffix_merge_rank)
            & (merge["rank"] <= prefix_merge_rank)
        )

    return exists(
        F.slice(edges, left_idx + 2, right_idx - left_idx - 1), applies_first
    ).eqNullSafe(True)
