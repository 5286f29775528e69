"""SentencePiece encoding and decoding, using a Viterbi search vectorized across words.

Each batch of texts is split into words at boundaries no piece can span, and each distinct word is encoded once.
Words of equal length are stacked into a matrix. At each position, the hashes of all substrings ending there are
looked up in the sorted piece keys, and a vectorized argmax stores the best piece as a backpointer.

For a unigram model, the best path is the one with the highest score. BPE scores are merge priorities, so their sum
is meaningless. The BPE encoding is the unique path on which no two adjacent pieces would have merged differently,
so the search allows only those transitions. In both cases the token ids match the SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siteledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    split_batches,
    to_string_array,
    string_buffers,
)
from siteledger.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel, extend_hashes

_BATCH_BYTES = 6 * 2**20
_LONG_WORD_LENGTH = 24
# Outside the Unicode range, so no piece can match the padding.
_PADDING = np.uint32(0x110000)
# Number of slots in the piece-pair cache (a prime).
_PAIR_CACHE_SIZE = 2_097_143


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether decoding restores the text. It is false only when the model is lossy, e.g. for
    a literal U+2581, which is read as a space. Null text yields nulls, empty text yields no tokens, and long text
    is never truncated. Ties are broken in favor of the longer final piece. Null ids and duplicate rows are encoded
    as usual, other columns are ignored, and empty input produces empty output. No shuffle is required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            round_trip = pc.equal(decode(ids, model), batch["text"])
            columns = [
                batch["doc_id"],
                ids,
                ids.value_lengths().cast(pa.int64()),
                round_trip,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "token_ids", "n_tokens", "round_trip"]
            )

    input_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return input_df.mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_documents(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Apply ``decode`` to each row's ``token_ids``, returning ``doc_id`` and ``text``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decode(batch["token_ids"], model)}
            )

    input_df = tokens.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")


def decode(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode lists of token ids to text. A null list yields null, and an out-of-vocabulary id raises an error.

    Null ids and control pieces are skipped, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    surfaces = model.surfaces.take(ids.flatten())
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    first_tokens = offsets[:-1]
    if model.trims_spaces:
        non_blank = np.flatnonzero(
            pc.invert(pc.is_in(surfaces, pa.array([None, b"", SPACE_MARK.encode()])))
        )
        first_tokens = np.append(non_blank, len(surfaces))[
            np.searchsorted(non_blank, first_tokens)
        ]
    data, byte_offsets = string_buffers(surfaces)
    texts = (
        data[start:end].tobytes().decode(errors="replace")
        for start, end in zip(byte_offsets[first_tokens], byte_offsets[offsets[1:]])
    )
    dummy_prefix = SPACE_MARK if model.adds_space or model.trims_spaces else ""
    decoded = pa.array(
        [text.removeprefix(dummy_prefix).replace(SPACE_MARK, " ") for text in texts],
        pa.string(),
    )
    return pc.if_else(ids.is_valid(), decoded, None)


class Encoder:
    """Encodes batches of texts, caching across batches which pairs of pieces may be adjacent."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._remembered = np.full(_PAIR_CACHE_SIZE, -2, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or null for a null text."""
        model = self._model
        data, text_offsets = string_buffers(self._normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = model.may_cut[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_string_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.flatten().to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if model.byte_ids is None:
            # Without byte fallback, consecutive unknown characters collapse into one token.
            keep_mask = (
                (ids != model.unknown)
                | run_start_mask(ids)
                | run_start_mask(parent_indices(offsets))
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._model.trims_spaces:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), " +", " ")
        if self._model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.utf8_rtrim(texts, " ") if self._model.trims_spaces else texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        model = self._model
        data, byte_offsets = string_buffers(words)
        code_points = np.append(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"), _PADDING
        )
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        piece_ending_at = np.empty(len(code_points), np.int32)
        # Long words rarely have equal lengths, so bucket them by power of two and pad to the longest in each bucket.
        buckets = np.where(
            lengths > _LONG_WORD_LENGTH, 1 << np.frexp(lengths)[1], lengths
        )
        for in_bucket in (buckets == bucket for bucket in np.unique(buckets)):
            positions = np.arange(lengths[in_bucket].max())[:, None]
            char_indices = np.where(
                positions < lengths[in_bucket],
                starts[in_bucket] + positions,
                len(code_points) - 1,
            )
            piece_ending_at[char_indices] = self._best_paths(code_points[char_indices])

        is_first_byte = (data & 0xC0) != 0x80
        piece_by_byte = piece_ending_at[np.cumsum(is_first_byte) - 1]
        ids = np.where(is_first_byte, piece_by_byte, NO_PIECE)
        if model.byte_ids is not None:
            ids = np.where(piece_by_byte == model.unknown, model.byte_ids[data], ids)
        return to_list_array(
            ids[ids != NO_PIECE], lengths_to_offsets(ids != NO_PIECE)[byte_offsets]
        )

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each character, or ``NO_PIECE``. The input has one column per word."""
        model, (length, num_words) = self._model, code_points.shape
        max_piece_length = model.index.lengths.max()
        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), model.unknown, np.int32)
        # Row k holds the hash of the substring starting k characters after the earliest possible start.
        hashes = np.zeros((0, num_words), np.uint64)
        zero_row = np.zeros((1, num_words), np.uint64)
        for end in range(1, length + 1):
            hashes = extend_hashes(
                np.vstack([hashes, zero_row])[-max_piece_length:], code_points[end - 1]
            )
            pieces = model.index.find(hashes)
            start_range = slice(end - len(hashes), end)
            pieces[-1, pieces[-1] == NO_PIECE] = model.unknown
            if model.histories is not None:
                matched = np.flatnonzero(pieces != NO_PIECE)
                pieces.put(
                    matched[
                        ~self._may_follow(
                            backpointers[start_range].take(matched),
                            pieces.take(matched),
                        )
                    ],
                    NO_PIECE,
                )
            candidate_scores = best_scores[start_range] + model.scores.take(pieces)
            best_rows = candidate_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                candidate_scores[best_rows, word_indices],
                pieces[best_rows, word_indices],
            )

        next_end = np.full(num_words, length)
        for end in range(length, 0, -1):
            on_path = next_end == end
            next_end -= on_path * np.maximum(model.index.lengths[backpointers[end]], 1)
            backpointers[end, ~on_path] = NO_PIECE
        return backpointers[1:]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call ``PieceModel.stay_apart`` through a cache whose entries are packed as ``pair_key << 1 | result``."""
        vocab_size = len(self._model.scores)
        pair_keys = left.astype(np.int64) * vocab_size + right
        entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._model.stay_apart(
                *np.divmod(new_keys, vocab_size)
            )
            self._remembered[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)
