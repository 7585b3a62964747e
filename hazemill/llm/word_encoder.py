"""Batch text encoding with the tokenizers library, tokenising each distinct word only once.

A byte-level tokenizer never merges a space with a preceding visible character, or a period or comma
with a preceding letter, so texts can be split at those boundaries without changing any token id.
Other tokenizer types receive whole texts.

Most words are plain: a space followed by letters, which the pre-tokenizer would not split further.
These are passed directly to the model in batches, since the library's per-word preprocessing costs
more than the BPE merges.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hazemill.llm.arrays import (
    to_binary_array,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    to_byte_buffer,
)

WORDS_PER_CALL = 64
STOP_PUNCTUATION = b".,"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
TWO_BYTE_SPACE_LEAD = 0xC2
THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class WordEncoder:
    """A tokenizer loaded from a JSON definition, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Each task gets one core; Spark already runs other tasks on the rest.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._token_bytes = _token_bytes(config)
        self._merges_plain_words = (
            self._token_bytes is not None
            and not config["model"].get("ignore_merges")
            and not any(
                all(map(self._is_letter, t["content"])) for t in config["added_tokens"]
            )
        )

    def encode(
        self, text_chunks: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's token ids and the offsets of its texts within those ids."""
        words, text_offsets_by_chunk = zip(*map(self._words, text_chunks))
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        ids_by_word = self._ids(dict_encoded.chunk(0).dictionary)
        for chunk, text_offsets in zip(dict_encoded.chunks, text_offsets_by_chunk):
            ids = ids_by_word.take(chunk.indices)
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._token_bytes is not None:
            spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
            follows_visible = (data[spaces - 1] > ord(" ")) & (
                data[spaces - 2] != TWO_BYTE_SPACE_LEAD
            )
            is_boundary[
                spaces[
                    follows_visible & ~np.isin(data[spaces - 3], THREE_BYTE_SPACE_LEADS)
                ]
            ] = True
            for punct_byte in STOP_PUNCTUATION:
                positions = np.flatnonzero(data[1:] == punct_byte) + 1
                is_boundary[
                    positions[
                        np.isin(
                            data[positions - 1], list(string.ascii_letters.encode())
                        )
                    ]
                ] = True
        word_offsets = np.append(np.flatnonzero(is_boundary), len(data))
        return to_binary_array(data, word_offsets, pa.string()), np.searchsorted(
            word_offsets, offsets
        )

    def _is_letter(self, character: str) -> bool:
        return len(self._tokenizer.pre_tokenizer.pre_tokenize_str("a" + character)) == 1

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        code_points, offsets = to_code_points(words)
        is_non_letter = np.bincount(code_points) > 0
        for code_point in np.flatnonzero(is_non_letter):
            is_non_letter[code_point] = not self._is_letter(chr(code_point))
        is_plain = row_sums(is_non_letter[code_points], offsets, np.int32) == 1
        is_plain[is_plain] = code_points[offsets[:-1][is_plain]] == ord(" ")
        return is_plain & (np.diff(offsets) > 1)

    def _ids(self, words: pa.Array) -> pa.ListArray:
        if not self._merges_plain_words:
            return self._ids_one_by_one(words)
        is_plain = self._are_plain(words)
        parts = [
            self._plain_ids(words.filter(is_plain)),
            self._ids_one_by_one(words.filter(~is_plain)),
        ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _plain_ids(self, words: pa.Array) -> pa.ListArray:
        """Run BPE on concatenated words. This matches per-word ids unless a token spans words."""
        data, offsets = to_byte_buffer(words)
        byte_level_text = str(_bytes_to_unicode()[data], "utf-16-le")
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        spans = pairwise([*offsets[:-1:WORDS_PER_CALL].tolist(), len(data)])
        id_batches = (
            bpe_tokenizer.encode_batch_fast([byte_level_text[start:end]])[0].ids
            for start, end in spans
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        first_token_indices = token_offsets.searchsorted(offsets)
        if not np.array_equal(
            token_offsets.take(first_token_indices, mode="clip"), offsets
        ):
            return self._ids_one_by_one(words)
        return to_list_array(ids, first_token_indices)

    def _ids_one_by_one(self, words: pa.Array) -> pa.ListArray:
        def encode_words(word_batch: list[str]) -> np.ndarray:
            options = {"is_pretokenized": True, "add_special_tokens": False}
            return np.array(
                self._tokenizer.encode_batch_fast([word_batch], **options)[0].ids,
                np.int32,
            )

        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if self._token_bytes is None:
            return pa.array(
                [encode_words([text]) for text in word_list], pa.list_(pa.int32())
            )
        starts = range(0, len(word_list), WORDS_PER_CALL)
        ids = np.concatenate(
            [
                encode_words(word_list[start : start + WORDS_PER_CALL])
                for start in starts
            ]
        )
        return to_list_array(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                to_byte_buffer(words)[1]
            ),
        )


def _bytes_to_unicode() -> np.ndarray:
    """Map each byte to its byte-level character: itself, or the next free code point from 256."""
    maps_to_self = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
    return np.where(
        maps_to_self, np.arange(256), 255 + np.cumsum(~maps_to_self)
    ).astype("<u2")


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if texts cannot safely be split into words."""
    pre_tokenizer = definition["pre_tokenizer"]
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer is not None
        and pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
    )
    if not is_byte_level or any(
        token["lstrip"]
        or token["rstrip"]
        or {*token["content"].encode()} & {*STOP_PUNCTUATION, ord(" ")}
        for token in added_tokens
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
