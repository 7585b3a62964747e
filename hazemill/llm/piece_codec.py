"""SentencePiece encoding and decoding of a corpus.

Texts are split into words at boundaries that no piece can span, so each word can be segmented
independently. Each distinct word in the corpus is segmented once by `piece_lattice`. The texts are
stored as compressed blocks of dictionary-encoded words, which are then expanded to piece ids.

A null or empty text has no ids. As in the SentencePiece library, U+2581 is treated as a space, so
texts containing it are the only ones that are not `lossless`. A run longer than `MAX_WORD_BYTES`
with no valid boundary is force-split; it decodes exactly, but ids next to those splits may differ
from the library's. See `documents` for the remaining edge cases.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
)

from hazemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    concat_ranges,
    to_byte_buffer,
)
from hazemill.llm.batches import Columns, to_single_row_list, map_batches
from hazemill.llm.documents import with_document_key
from hazemill.llm.piece_lattice import with_piece_ids
from hazemill.llm.piece_model import SPACE_MARK, PieceModel
from hazemill.llm.tables import working_tables
from hazemill.llm.vocabulary import (
    Splitter,
    encode_texts,
    count_words,
    split_by_frequency,
)
from hazemill.sources.scratch import materialize

MAX_WORD_BYTES = 1024
MAX_FREQUENT_WORDS = 1 << 19
NUM_SHORT_CODES = 192
BLOCK_SCHEMA = (
    "doc_ids array<long>, checksums array<long>, offsets array<int>, codes array<binary>, "
    "rare array<string>"
)


def encode(
    docs: DataFrame, model: PieceModel, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_tokens` and a `lossless` round-trip flag.

    Each task keeps the ids of up to `frequent_words` words in memory. This does not affect the result.
    """
    normalized_text = replace("text", lit(SPACE_MARK), lit(" "))
    prefix = when((col("text") != "") & lit(model.adds_space), " ").otherwise("")
    texts = with_document_key(docs).select(
        "doc_id",
        crc32("text").alias("checksum"),
        concat(prefix, normalized_text).alias("text"),
    )
    split = partial(_split_words, joinable=model.joinable_bytes())

    with working_tables(docs.sparkSession) as work:
        words = work.store(count_words(texts, split))
        vocabulary = work.store(with_piece_ids(words, model))
        work.release(words)
        frequent, rare = split_by_frequency(vocabulary, frequent_words)
        pack_blocks = partial(
            _pack_blocks, split=split, frequent=frequent["word"].combine_chunks()
        )
        blocks = materialize(
            map_batches(texts, pack_blocks, BLOCK_SCHEMA).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        rare_ids = materialize(
            blocks.select("block", posexplode("rare").alias("slot", "word"))
            .join(rare, "word")
            .groupBy("block")
            .agg(
                sort_array(collect_list(struct("slot", "ids")))["ids"].alias("rare_ids")
            )
        )
    expand_blocks = partial(
        _expand_blocks,
        frequent_ids=frequent["ids"].combine_chunks(),
        surfaces=model.surfaces,
        adds_space=model.adds_space,
    )
    return map_batches(
        blocks.drop("rare").repartition("block").join(rare_ids, "block", "left"),
        expand_blocks,
        "doc_id long, ids array<int>, n_tokens long, lossless boolean",
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace the `text` column by decoding `ids`.

    A null `ids` array decodes to an empty string. Control ids, null elements and out-of-vocabulary
    ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    surfaces = model.surfaces
    adds_space = model.adds_space

    def decode_to_bytes(ids: pa.Array) -> pa.Array:
        return _decode_ids(pa.concat_arrays([ids.fill_null([])]), surfaces, adds_space)

    decoded = arrow_udf(decode_to_bytes, "binary")(col("ids").cast("array<int>"))
    return encoded_df.withColumn("text", make_valid_utf8(decoded.cast("string")))


def _split_words(texts: pa.Array, joinable: np.ndarray) -> pa.ListArray:
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    lengths = np.diff(word_offsets)
    if len(oversized := np.flatnonzero(lengths > MAX_WORD_BYTES)):
        n_splits = (lengths[oversized] - 1) // MAX_WORD_BYTES
        forced_splits = (
            np.repeat(word_offsets[oversized], n_splits)
            + concat_ranges(1, n_splits) * MAX_WORD_BYTES
        )
        while (is_continuation_byte := data[forced_splits] & 0xC0 == 0x80).any():
            forced_splits -= is_continuation_byte
        is_boundary[forced_splits] = True
        word_offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, word_offsets, pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], split: Splitter, frequent: pa.Array
) -> Iterator[Columns]:
    for encoded in encode_texts(batches, split, frequent):
        yield [
            to_single_row_list(encoded.rows["doc_id"]),
            to_single_row_list(encoded.rows["checksum"]),
            to_single_row_list(encoded.offsets),
            [_compress_codes(encoded.codes)],
            to_single_row_list(encoded.rare),
        ]


def _expand_blocks(
    batches: Iterator[pa.RecordBatch],
    frequent_ids: pa.Array,
    surfaces: pa.Array,
    adds_space: bool,
) -> Iterator[Columns]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        offsets = block["offsets"].values.to_numpy()
        codes = _decompress_codes(block["codes"].as_py(), int(offsets[-1]))
        rare_ids = block["rare_ids"].values or frequent_ids[:0]
        ids_per_word = pa.concat_arrays(
            [frequent_ids, rare_ids.cast(frequent_ids.type)]
        ).take(codes)
        ids = to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )
        checksums = [
            zlib.crc32(text)
            for text in _decode_ids(ids, surfaces, adds_space).to_pylist()
        ]
        lossless = block["checksums"].values.to_numpy() == checksums
        yield [block["doc_ids"].values, ids, ids.value_lengths(), lossless]


def _compress_codes(codes: np.ndarray) -> list[bytes]:
    """Compress word codes into byte streams. The most frequent words use only the first stream."""
    is_long = codes >= NUM_SHORT_CODES
    prefixes = np.where(is_long, NUM_SHORT_CODES + (codes >> 16), codes)
    low_bytes = codes[is_long].astype("<u2").view(np.uint8).reshape(-1, 2).T
    streams = [
        np.minimum(prefixes, 255).astype("u1"),
        prefixes[prefixes >= 255].astype("<u2"),
        *low_bytes,
    ]
    return [pa.compress(stream.tobytes(), "zstd", asbytes=True) for stream in streams]


def _decompress_codes(streams: list[bytes], n_codes: int) -> np.ndarray:
    def read_stream(index: int, count: int, dtype: str = "u1") -> np.ndarray:
        content = pa.decompress(
            streams[index], int(count) * np.dtype(dtype).itemsize, "zstd"
        )
        return np.frombuffer(content, dtype).astype(np.int32)

    codes = read_stream(0, n_codes)
    codes[codes == 255] = read_stream(1, np.sum(codes == 255), "<u2")
    long_idx = np.flatnonzero(codes >= NUM_SHORT_CODES)
    codes[long_idx] = (
        (codes[long_idx] - NUM_SHORT_CODES) << 16
        | read_stream(3, len(long_idx)) << 8
        | read_stream(2, len(long_idx))
    )
    return codes


def _decode_ids(ids: pa.ListArray, surfaces: pa.Array, adds_space: bool) -> pa.Array:
    flat_ids = ids.values.fill_null(-1).to_numpy().view(np.uint32)
    padded_surfaces = pa.concat_arrays([surfaces, pa.array([b""])])
    data, offsets = to_byte_buffer(
        padded_surfaces.take(np.minimum(flat_ids, len(surfaces)))
    )
    texts = to_binary_array(data, offsets[ids.offsets.to_numpy()])
    if not adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
