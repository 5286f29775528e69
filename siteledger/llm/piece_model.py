"""Array-based representation of a SentencePiece model for vectorised substring lookups."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from siteledger.llm.arrays import HASH_MULTIPLIER, run_start_mask

SPACE_MARK = "▁"
NO_PIECE = -1

_Piece = ModelProto.SentencePiece
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_FILTER_BITS = 20


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character. The empty string hashes to 0."""
    return (hashes + code_points + np.uint64(1)) * HASH_MULTIPLIER


class PieceIndex:
    """Looks up pieces by binary search over sorted hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, texts: list[str]) -> None:
        """Index the texts, using list positions as piece ids. Empty texts are skipped."""
        self.lengths = np.array([len(text) for text in texts])
        code_points = np.array(texts).view(np.uint32).reshape(len(texts), -1)
        self._hashes = np.zeros(len(texts), np.uint64)
        for position, column in enumerate(code_points.T):
            self._hashes = np.where(
                position < self.lengths,
                extend_hashes(self._hashes, column),
                self._hashes,
            )
        nonempty_ids = np.flatnonzero(self.lengths)
        self._ids = nonempty_ids[np.argsort(self._hashes[nonempty_ids])].astype(
            np.int32
        )
        self._keys = self._hashes[self._ids]
        if not run_start_mask(self._keys).all():
            raise ValueError("Two pieces of the model have the same hash.")
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[self._keys >> (64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``NO_PIECE`` if there is no match."""
        piece_ids = np.full(hashes.size, NO_PIECE, np.int32)
        candidates = np.flatnonzero(
            self._filter.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
        )
        probes = hashes.take(candidates)
        slots = np.searchsorted(self._keys[:-1], probes)
        piece_ids[candidates] = np.where(
            self._keys[slots] == probes, self._ids[slots], NO_PIECE
        )
        return piece_ids.reshape(hashes.shape)

    def find_joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece id for the concatenation of each left and right piece, or ``NO_PIECE``."""
        return self.find(
            self._hashes[left]
            * HASH_MULTIPLIER ** self.lengths[right].astype(np.uint64)
            + self._hashes[right]
        )


@dataclass(frozen=True)
class MergeHistories:
    """The sequence of byte-pair encoding (BPE) merges that builds each piece from its characters.

    Column ``k`` holds the piece's ``first`` and ``last`` symbol after ``k`` merges, and the ``priority`` of its next
    merge, which is negative infinity once the piece is fully merged.
    """

    first: np.ndarray
    last: np.ndarray
    priority: np.ndarray
    is_reachable: np.ndarray

    @classmethod
    def of(cls, texts: list[str], scores: list[float]) -> MergeHistories:
        id_by_text = {text: piece_id for piece_id, text in enumerate(texts) if text}
        score_by_text = {
            text: scores[piece_id] for text, piece_id in id_by_text.items()
        }
        shape = len(texts), max(map(len, texts))
        first = np.zeros(shape, np.int32)
        last = np.zeros(shape, np.int32)
        priority = np.full(shape, -np.inf, "f4")
        is_reachable = np.zeros(len(texts), bool)
        for text, piece_id in id_by_text.items():
            symbols = list(text)
            for step in range(len(text)):
                first[piece_id, step], last[piece_id, step] = (
                    id_by_text[symbols[0]],
                    id_by_text[symbols[-1]],
                )
                merge_scores = [
                    score_by_text.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-math.inf)) == -math.inf:
                    break
                priority[piece_id, step], position = best_score, merge_scores.index(
                    best_score
                )
                symbols[position : position + 2] = [
                    symbols[position] + symbols[position + 1]
                ]
            is_reachable[piece_id] = len(symbols) == 1
        return cls(first, last, priority, is_reachable)


@dataclass(frozen=True)
class PieceModel:
    """A unigram model, or a BPE model if ``histories`` is set. The index stores ``SPACE_MARK`` as a plain space.

    ``scores`` has a trailing entry for ``NO_PIECE``. ``surfaces`` holds the decoded bytes of each id, and
    ``byte_ids`` encodes unknown characters when byte fallback is enabled. ``may_cut`` marks the byte pairs that are
    safe to split between because no piece or UTF-8 character can span them.
    """

    index: PieceIndex
    scores: np.ndarray
    histories: MergeHistories | None
    surfaces: pa.Array
    unknown: int
    byte_ids: np.ndarray | None
    may_cut: np.ndarray
    adds_space: bool
    trims_spaces: bool

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each pair, whether BPE encodes the concatenated text as exactly those two pieces.

        Both merge histories are replayed in priority order, with ties going to the leftmost merge. A pair is valid
        unless, at some step, a merge across the boundary would precede the next merge of both pieces.
        """
        histories = self.histories
        is_valid = histories.is_reachable[right] | (right == self.unknown)
        active = np.flatnonzero(
            is_valid & (left != self.unknown) & (right != self.unknown)
        )
        left_step, right_step = np.zeros((2, len(active)), np.int64)
        while len(active):
            left_idx = (left[active], left_step)
            right_idx = (right[active], right_step)
            left_priority = histories.priority[left_idx]
            right_priority = histories.priority[right_idx]
            boundary_priority = self.scores[
                self.index.find_joined(
                    histories.last[left_idx], histories.first[right_idx]
                )
            ]
            is_merged = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid[active[is_merged]] = False
            still_active, advance_left = (
                ~is_merged & (np.maximum(left_priority, right_priority) > -np.inf),
                left_priority >= right_priority,
            )
            active, left_step, right_step = (
                values[still_active]
                for values in (
                    active,
                    left_step + advance_left,
                    right_step + ~advance_left,
                )
            )
        return is_valid


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse the bytes of a ``.model`` file. Models that normalise anything other than whitespace are rejected."""
    proto = ModelProto.FromString(content)
    _require_supported(proto)
    trainer = proto.trainer_spec
    piece_types = np.array([piece.type for piece in proto.pieces])
    texts = [
        piece.piece.replace(SPACE_MARK, " ") if piece.type == _Piece.NORMAL else ""
        for piece in proto.pieces
    ]
    scores = np.array([piece.score for piece in proto.pieces])
    unk_id = int(np.argmax(piece_types == _Piece.UNKNOWN))
    scores[unk_id] = scores[piece_types == _Piece.NORMAL].min() - _UNKNOWN_PENALTY
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for byte_pair in {pair for text in texts for pair in pairwise(text.encode())}:
        can_split[byte_pair] = False
    return PieceModel(
        index=PieceIndex(texts),
        scores=np.append(scores, -np.inf),
        histories=(
            MergeHistories.of(texts, scores.tolist())
            if trainer.model_type == TrainerSpec.BPE
            else None
        ),
        surfaces=pa.array(
            [_surface_bytes(piece, trainer.unk_surface) for piece in proto.pieces]
        ),
        unknown=unk_id,
        byte_ids=(
            np.flatnonzero(piece_types == _Piece.BYTE).astype(np.int32)
            if trainer.byte_fallback
            else None
        ),
        may_cut=can_split,
        adds_space=proto.normalizer_spec.add_dummy_prefix,
        trims_spaces=proto.normalizer_spec.remove_extra_whitespaces,
    )


def _require_supported(proto: ModelProto) -> None:
    normalizer = proto.normalizer_spec
    trainer = proto.trainer_spec
    unsupported = {
        "a type other than unigram or BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "a character map": normalizer.precompiled_charsmap,
        "unmarked or trailing spaces": not normalizer.escape_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": {piece.type for piece in proto.pieces}
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"Models with {' or '.join(violations)} are not supported.")


def _surface_bytes(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    return (
        {_Piece.UNKNOWN: unk_surface, _Piece.CONTROL: ""}
        .get(piece.type, piece.piece)
        .encode()
    )
