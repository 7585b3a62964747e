"""Document log-probability scoring with a recurrent language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The network's
vocabulary holds the most frequent words. All other words share one symbol, whose probability is
divided in proportion to their add-one counts over the whole training set, so the model remains a
distribution over all words.

Training runs for one epoch. Documents are hash-partitioned into shards; in each round, a group of
shards trains in parallel from the same weights and the results are averaged. Rounds grow fourfold,
so their number is logarithmic in the corpus size. Results do not depend on input partitioning.

A null or empty text consists of only the end token. Every row is counted and scored, including
duplicates. Without training rows, all counts are 0 and the network stays untrained. See also
`documents`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from hazemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    to_byte_buffer,
)
from hazemill.llm.batches import Columns, map_batches, map_chunks
from hazemill.llm.documents import DOCUMENT_KEY, with_document_key
from hazemill.llm.gru import END, Gru
from hazemill.llm.tables import working_tables
from hazemill.llm.vocabulary import encode_texts, count_words, split_by_frequency
from hazemill.sources.scratch import materialize

RARE_SYMBOL = END + 1
END_WORD = ""
ROUND_GROWTH_FACTOR = 4
MAX_SHARDS = 100_000
AVERAGING_FAN_IN = 32
SCORING_CHUNK_BYTES = 16 << 20
REPLICA_SCHEMA = "shard int, n_tokens long, weights binary"

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, row_number() OVER () AS row_no FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
"""


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters. The vocabulary must be below 65,535 words.

    Each task holds the counts of up to `frequent_words` words, from which the network's vocabulary
    is selected. Shards grow beyond `shard_tokens` if their number would exceed `MAX_SHARDS`.
    """

    network_words: int = 4096
    classes: int = 32
    embedding_size: int = 16
    hidden_size: int = 24
    backpropagation_steps: int = 16
    learning_rate: float = 0.02
    shard_tokens: int = 1 << 20
    frequent_words: int = 1 << 19


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score all rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, and two
    log10 probabilities: `base_score` from the add-one unigram model and `score` from the network.
    """
    texts = with_document_key(docs, held_out.eqNullSafe(True).alias("held_out")).select(
        "doc_id",
        "held_out",
        xxhash64(*DOCUMENT_KEY).alias("draw"),
        concat("text", lit(" ")).alias("text"),
    )
    with working_tables(docs.sparkSession) as work:
        word_counts = work.store(
            count_words(texts.filter("NOT held_out"), _split_tokens)
        )
        n_tokens, n_words = word_counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        frequent, infrequent = split_by_frequency(word_counts, settings.frequent_words)
        n_end_tokens = (
            word_counts.filter(col("word") == END_WORD).agg(F.sum("count")).first()[0]
            or 0
        )
        symbols, symbol_counts = _assign_symbols(
            frequent, n_end_tokens, n_tokens + n_words + 1, settings.network_words
        )

        schema = (
            "doc_id long, held_out boolean, draw long, symbols binary, n_tokens long, "
            "log_counts double, rare_log_counts double, n_rare long, unlisted array<string>"
        )
        encoded = map_batches(
            texts, partial(_encode_batches, frequent=frequent, symbols=symbols), schema
        )
        encoded = work.store(
            encoded.withColumn("row_id", monotonically_increasing_id())
        )
        model = Gru.untrained(
            symbol_counts,
            settings.classes,
            settings.embedding_size,
            settings.hidden_size,
        )
        model = _train_model(model, encoded.filter("NOT held_out"), n_tokens, settings)

        log_count = log10(col("count") + 1)
        infrequent_stats = (
            encoded.select("row_id", explode("unlisted").alias("word"))
            .join(infrequent, "word")
            .groupBy("row_id")
            .agg(
                count("*").alias("n_found"),
                F.sum(log_count).alias("found"),
                F.sum(when(col("word") != END_WORD, log_count)).alias("rare_found"),
            )
        )
        network_scores = map_chunks(
            encoded.select("row_id", "symbols"),
            partial(_predict, model=model),
            "row_id long, network double",
            "symbols",
            SCORING_CHUNK_BYTES,
        )
        unigram_score = expr("log_counts + found") - col("n_tokens") * np.log10(
            n_tokens + n_words + 1
        )
        rare_log_normalizer = col("n_rare") * np.log10(symbol_counts[RARE_SYMBOL])
        rare_log_prob = expr("rare_log_counts + rare_found") - rare_log_normalizer
        return materialize(
            encoded.withColumn("n_listed", col("n_tokens") - size("unlisted"))
            .join(network_scores, "row_id")
            .join(infrequent_stats, "row_id", "left")
            .fillna(0, ["n_found", "found", "rare_found"])
            .select(
                "doc_id",
                "held_out",
                "n_tokens",
                expr("n_listed + n_found").alias("n_known"),
                lit(n_tokens).cast("long").alias("train_tokens"),
                unigram_score.alias("base_score"),
                (col("network") + rare_log_prob).alias("score"),
            )
        )


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts. Each must end in a space, which yields the empty string as the end token."""
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(texts)))


def _assign_symbols(
    frequent: pa.Table, n_end_tokens: int, smoothed_total: int, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the network symbol for each frequent word, and each symbol's add-one count."""
    is_end = pc.equal(frequent["word"], END_WORD).to_numpy().astype(bool)
    vocab_indices = np.flatnonzero(~is_end)[:vocab_size]
    symbols = np.where(is_end, END, RARE_SYMBOL).astype(np.uint16)
    symbols[vocab_indices] = RARE_SYMBOL + 1 + np.arange(len(vocab_indices))
    symbol_counts = np.concatenate(
        [[n_end_tokens + 1, 0], frequent["count"].to_numpy()[vocab_indices] + 1]
    )
    symbol_counts[RARE_SYMBOL] = max(smoothed_total - symbol_counts.sum(), 1)
    return symbols, symbol_counts


def _encode_batches(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table, symbols: np.ndarray
) -> Iterator[Columns]:
    """Encode texts as symbols and sum log10(count + 1) over each text's frequent words."""
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0)
    symbols = np.append(symbols, np.uint16(RARE_SYMBOL))
    for encoded in encode_texts(
        batches, _split_tokens, frequent["word"].combine_chunks()
    ):
        is_infrequent = encoded.codes >= len(frequent)
        token_symbols = symbols.take(encoded.codes, mode="clip")
        token_log_counts = log_counts.take(encoded.codes, mode="clip")
        token_symbols[encoded.offsets[1:] - 1] = END
        yield [
            *encoded.rows.select(["doc_id", "held_out", "draw"]).columns,
            to_binary_array(token_symbols, encoded.offsets),
            np.diff(encoded.offsets).astype(np.int64),
            row_sums(token_log_counts, encoded.offsets),
            row_sums(
                token_log_counts * (token_symbols == RARE_SYMBOL), encoded.offsets
            ),
            row_sums(token_symbols == RARE_SYMBOL, encoded.offsets, np.int64),
            to_list_array(
                encoded.rare.take(encoded.codes[is_infrequent] - len(frequent)),
                lengths_to_offsets(row_sums(is_infrequent, encoded.offsets, np.int64)),
            ),
        ]


def _train_model(
    model: Gru, train_docs: DataFrame, n_tokens: int, settings: ModelSettings
) -> Gru:
    n_shards = min(-(-n_tokens // settings.shard_tokens), MAX_SHARDS)
    first_shard = 0
    n_replicas = 1
    rate = settings.learning_rate
    while first_shard < n_shards:
        n_replicas = min(n_replicas, n_shards - first_shard)
        shard = (pmod("draw", lit(n_shards)) - first_shard).cast("int").alias("shard")
        round_docs = (
            train_docs.select(shard, "draw", "symbols")
            .filter(col("shard").between(0, n_replicas - 1))
            .repartitionById(n_replicas, "shard")
            .sortWithinPartitions("draw")
        )
        train_shard = partial(
            _train_replica, model=model, steps=settings.backpropagation_steps, rate=rate
        )
        for replica in _average_replicas(
            map_batches(round_docs, train_shard, REPLICA_SCHEMA), n_replicas
        ).collect():
            model = replace(model, flat=np.frombuffer(replica.weights, np.float32))
        first_shard = first_shard + n_replicas
        n_replicas = n_replicas * ROUND_GROWTH_FACTOR
        rate = settings.learning_rate / 2
    return model


def _train_replica(
    batches: Iterator[pa.RecordBatch], model: Gru, steps: int, rate: float
) -> Iterator[Columns]:
    n_tokens = 0
    for batch in batches:
        symbols = to_byte_buffer(batch["symbols"])[0].view("u2")
        model = model.trained(symbols, steps, rate)
        n_tokens = n_tokens + len(symbols)
    if n_tokens:
        yield [batch["shard"][:1], [n_tokens], [model.flat.tobytes()]]


def _average_replicas(replicas: DataFrame, n_replicas: int) -> DataFrame:
    """Average replicas, weighted by token count, using a tree reduction with bounded fan-in."""

    def average_group(group: pa.Table) -> pa.Table:
        token_counts = group["n_tokens"].to_numpy()
        weights = [
            np.frombuffer(serialized, np.float32)
            for serialized in group["weights"].to_pylist()
        ]
        serialized = (
            np.average(weights, axis=0, weights=token_counts)
            .astype(np.float32)
            .tobytes()
        )
        return pa.table(
            [group["shard"][:1], [token_counts.sum()], [serialized]], group.column_names
        )

    while n_replicas > 1:
        parent_shard = floor(col("shard") / AVERAGING_FAN_IN).cast("int")
        replicas = (
            replicas.withColumn("shard", parent_shard)
            .groupBy("shard")
            .applyInArrow(average_group, REPLICA_SCHEMA)
        )
        n_replicas = -(-n_replicas // AVERAGING_FAN_IN)
    return replicas


def _predict(chunk: pa.RecordBatch, model: Gru) -> Columns:
    data, offsets = to_byte_buffer(chunk["symbols"])
    return [
        chunk["row_id"],
        model.log_likelihoods(data.view("u2"), offsets // 2) / np.log(10),
    ]
