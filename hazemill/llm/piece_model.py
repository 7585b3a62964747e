"""Load a SentencePiece model file into a table of pieces.

Only lossless models are supported: no normalization, whitespace preserved, and byte fallback
enabled. Pieces are stored with a plain space in place of the U+2581 marker.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from hazemill.errors import SettingsError

SPACE_MARK = "▁"
INFINITE_RANK = 1 << 30
NOT_A_PART = -1
PIECES_SCHEMA = (
    "piece string, id int, score double, rank int, split int, "
    "prefix_lives array<int>, suffix_lives array<int>"
)

# Protobuf field numbers, model types, and wire types and sizes used in the model file.
TRAINER_FIELD, MODEL_TYPE_FIELD = 2, 3
UNIGRAM, BPE = 1, 2
VARINT, SIZED, FIXED_BYTES = 0, 2, {1: 8, 5: 4}

# Text that any Unicode normalization or whitespace cleanup would change.
NORMALIZATION_PROBE_TEXT = "ﬁ Á  Ａ\t\n "


@dataclass(frozen=True)
class PieceModel:
    """A loaded model. `pieces` follows `PIECES_SCHEMA`; `surfaces` maps each id to its decoded bytes.

    The last four columns describe how a BPE model builds a piece: the merge with the given `rank`
    joins its first `split` characters to the rest. The n-th entry of `prefix_lives` (`suffix_lives`)
    is the rank of the merge that consumes the symbol made of the first (last) n characters.
    """

    pieces: pa.Table
    surfaces: pa.Array
    first_byte_id: int
    adds_space: bool

    def joinable_bytes(self) -> np.ndarray:
        """Return a mask of byte pairs a piece or character can span, indexed by 256 * first + second."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        texts = self.pieces["piece"].to_pylist()
        for pair in {pair for text in texts for pair in pairwise(text.encode())}:
            joinable[pair] = True
        return joinable.ravel()


def load_piece_model(path: str) -> PieceModel:
    """Load and validate a unigram or BPE model."""
    content = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=content)
    model_type = _parse_protobuf_fields(
        _parse_protobuf_fields(content).get(TRAINER_FIELD, b"")
    ).get(MODEL_TYPE_FIELD, UNIGRAM)
    first_byte_id = model.piece_to_id("<0x00>")
    is_lossless = (
        model.decode(model.encode(NORMALIZATION_PROBE_TEXT)) == NORMALIZATION_PROBE_TEXT
    )
    if not (
        model_type in (UNIGRAM, BPE) and is_lossless and model.IsByte(first_byte_id)
    ):
        raise SettingsError(
            f"{path} is not a lossless unigram or BPE model with byte fallback"
        )

    surfaces, ids = [b""] * len(model), {}
    for piece_id in range(len(model)):
        if model.IsByte(piece_id):
            surfaces[piece_id] = bytes([piece_id - first_byte_id])
        elif not (
            model.IsControl(piece_id)
            or model.IsUnknown(piece_id)
            or model.IsUnused(piece_id)
        ):
            text = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            surfaces[piece_id], ids[text] = text.encode(), piece_id
    scores = {text: model.get_score(piece_id) for text, piece_id in ids.items()}

    if model_type == UNIGRAM:
        rows = [
            (text, ids[text], score, INFINITE_RANK, 0, [], [])
            for text, score in scores.items()
        ]
    else:
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        ranks = {text: rank_by_score[score] for text, score in scores.items()}
        merge_traces = {text: _trace_merges(text, ranks) for text in ids}
        rows = [
            (text, ids[text], 0.0, ranks[text], *trace)
            for text, trace in merge_traces.items()
            if trace
        ]
    column_names = [column.split()[0] for column in PIECES_SCHEMA.split(", ")]
    pieces = pa.table([list(column) for column in zip(*rows)], names=column_names)
    adds_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
    return PieceModel(pieces, pa.array(surfaces), first_byte_id, adds_space)


def _trace_merges(
    piece: str, ranks: dict[str, int]
) -> tuple[int, list[int], list[int]] | None:
    """Return a piece's split point and prefix and suffix merge ranks, or None if BPE cannot build it."""
    symbols, split = list(piece), 0
    prefix_merge_ranks = [NOT_A_PART] * (len(piece) - 1) + [INFINITE_RANK]
    suffix_merge_ranks = prefix_merge_ranks.copy()
    while len(symbols) > 1:
        rank, index = min(
            (ranks.get(a + b, INFINITE_RANK), i)
            for i, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == INFINITE_RANK:
            return None
        split = len(symbols[0])
        if index == 0:
            prefix_merge_ranks[split - 1] = rank
        if index == len(symbols) - 2:
            suffix_merge_ranks[len(symbols[-1]) - 1] = rank
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return split, prefix_merge_ranks, suffix_merge_ranks


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message's fields. Needed because the library does not expose the model type."""
    fields, position = {}, 0

    def read_varint() -> int:
        nonlocal position
        value, shift, has_more = 0, 0, True
        while has_more:
            has_more, payload = divmod(message[position], 128)
            value, shift, position = value | payload << shift, shift + 7, position + 1
        return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == VARINT:
            fields[field_number] = read_varint()
        else:
            size = read_varint() if wire_type == SIZED else FIXED_BYTES[wire_type]
            fields[field_number], position = (
                message[position : position + size],
                position + size,
            )
    return fields
