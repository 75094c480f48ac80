"""SentencePiece encoding and decoding, using streaming Viterbi for segmentation.

The ``sentencepiece`` package is only used to read the model file. For a unigram model, the cost of
a piece is its negative log-probability. For a BPE model, all pieces have zero cost, but two may be
adjacent only if applying the BPE merges to their characters yields exactly those two pieces. Only
one path satisfies this constraint at every step, and it matches running BPE on the whole text, so
the ids are the same as those the model was trained with.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillworks.llm.tasks import to_list_array, doc_id, map_slices, text_or_empty
from tillworks.llm.viterbi import StreamingViterbi

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
WORD_CACHE_SIZE = 170_000
PAIR_CACHE_SIZE = 200_000
_MAX_CACHED_WORD_LENGTH = 64
_FALLBACK_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ ".encode()
_CONTINUATION_BYTES = slice(0x80, 0xC0)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: piece ids and scores, surface bytes per id, and fallback ids."""

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        vocab, surfaces, byte_ids = {}, [], {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                byte_ids[byte := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte]))
            elif model.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_SURFACE)
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            else:
                vocab[piece] = piece_id, model.get_score(piece_id)
                surfaces.append(piece.encode())
        return cls(vocab, surfaces, byte_ids, model.unk_id())

    def ids_of(self, piece: str) -> Sequence[int]:
        """Return the token ids for a piece.

        Out-of-vocabulary input uses byte fallback if the model supports it, or else the unknown id.
        """
        if piece in self.pieces:
            return self.pieces[piece][:1]
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in piece.encode()]

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        surfaces = to_list_array(
            offsets - offsets[0], pa.array(self.surfaces, pa.large_binary()).take(ids)
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary()))
        return [
            text.decode(errors="replace").removeprefix(" ")
            for text in joined.to_pylist()
        ]

    def viterbi(self) -> StreamingViterbi:
        """Build the Viterbi segmenter, treating all-integer scores as BPE merge ranks."""
        costs = {piece: -score for piece, (_, score) in self.pieces.items()}
        if not all(cost.is_integer() for cost in costs.values()):
            return StreamingViterbi(costs, max(costs.values()) + _FALLBACK_PENALTY)
        is_valid_pair = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        return StreamingViterbi(
            dict.fromkeys(costs, 0.0), _FALLBACK_PENALTY, is_valid_pair
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether running BPE on ``left + right`` yields exactly these pieces.

        Merges are applied highest score first, with ties broken by the leftmost position.
        """
        symbols = list(left + right)
        while merges := [
            (-self.pieces[merged][1], i)
            for i, merged in enumerate(map("".join, pairwise(symbols)))
            if merged in self.pieces
        ]:
            i = min(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode to the input text. SentencePiece's leading space is
    added but no other normalisation is applied, so with byte fallback every text round-trips, even
    one containing ``SPACE_MARK``. Null or empty text yields no ids. Each row is encoded in full and
    independently, so null document ids and duplicate rows are preserved. Does not shuffle.
    """
    # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def encode_batch(batch: pa.RecordBatch) -> list:
        if not encoder_cache.value:
            encoder_cache.value.append(_Encoder(model))
        texts = batch["text"].to_pylist()
        ids = encoder_cache.value[0].encode(texts)
        round_trips = [
            text == decoded for text, decoded in zip(texts, model.decode(ids))
        ]
        return [batch["doc_id"], ids, ids.value_lengths(), round_trips]

    schema = "doc_id long, ids array<int>, n_tokens long, round_trips boolean"
    return map_slices(docs.select(doc_id(), text_or_empty()), encode_batch, schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column, which may come from any encoder, into ``doc_id`` and ``text``.

    A null list decodes to an empty string, and control ids are skipped. A null or unknown id
    decodes to ``⁇``, and invalid UTF-8 decodes to the replacement character.
    """
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<long>").alias("ids")
    return map_slices(
        encoded_df.select(doc_id(), ids),
        lambda batch: [batch["doc_id"], model.decode(batch["ids"])],
        "doc_id long, text string",
    )


class _Encoder(dict):
    """An encoder that caches packed ids per word, evicting words unused for two generations.

    Every segmentation has a boundary between two characters that are never adjacent within a piece,
    such as before a space or comma. A word is the span between two such boundaries, so its ids do
    not depend on context.
    """

    def __init__(self, model: PieceModel) -> None:
        self._viterbi = model.viterbi()
        self._packed = lru_cache(PAIR_CACHE_SIZE)(
            lambda p: array("i", model.ids_of(p)).tobytes()
        )
        self._older: dict[str, bytes] = {}
        self._is_meeting = np.ones((256, 256), bool)
        self._is_meeting[:, _CONTINUATION_BYTES] = False
        for pair in {
            pair for piece in model.pieces for pair in pairwise(piece.encode())
        }:
            self._is_meeting[pair] = False

    def encode(self, texts: list[str]) -> pa.ListArray:
        prefixed = [f" {text}".encode() if text else b"" for text in texts]
        buffer = b"".join(prefixed)
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        byte_values = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self._is_meeting[byte_values[:-1], byte_values[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(buffer)
        ).dictionary_encode()
        packed_ids = list(
            map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
        )
        ids = np.frombuffer(b"".join(packed_ids), np.intc)
        ids_by_word = to_list_array(
            np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize, ids
        ).take(words.indices)
        return to_list_array(
            ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            ids_by_word.values,
        )

    def __missing__(self, word: str) -> bytes:
        packed_ids = self._older.pop(word, None) or b"".join(
            map(self._packed, chain.from_iterable(self._viterbi.segment(word)))
        )
        if len(self) >= WORD_CACHE_SIZE:
            self._older = self.copy()
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids
