"""Encode text to SentencePiece token IDs with streaming Viterbi, and decode IDs back to text.

Each batch is first split between adjacent bytes that never occur together in a piece, since every
segmentation has a boundary there. Viterbi runs only on the distinct segments, and each worker caches
the results for short ones. The IDs match SentencePiece's output for both unigram and BPE models.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pricewright.llm.batches import (
    list_array,
    lengths_to_offsets,
    broadcast_lazy_singleton,
    sanitize_utf8,
    with_batch_columns,
)
from pricewright.llm.expressions import column
from pricewright.llm.viterbi import BoundedCache, BpeSegmenter, UnigramSegmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_MAX_CACHED_BYTES = 48


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode to the original text).

    The model defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``. Each row's text is encoded in
    full, without BOS or EOS tokens. An empty string produces an empty array. A null text produces
    null IDs and 0 tokens, and counts as round-tripping. Text that is changed by the model's
    normalizer, or that contains the whitespace marker U+2581, does not round-trip.
    """
    get_vocabulary = _broadcast_vocabulary(docs, model_path)

    def encode(texts: pa.Array) -> tuple:
        ids = get_vocabulary().encode(texts)
        round_trips = pc.equal(get_vocabulary().decode(ids), texts).fill_null(True)
        return ids, ids.value_lengths().fill_null(0).cast(pa.int64()), round_trips

    return with_batch_columns(
        docs,
        sanitize_utf8(text_col),
        encode,
        "token_ids array<int>, n_tokens long, round_trips boolean",
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs into a ``text`` column.

    Null decodes to null and an empty array to an empty string. Control tokens are skipped, null and
    out-of-range IDs map to the unknown token, and byte tokens that form invalid UTF-8 become U+FFFD.
    """
    get_vocabulary = _broadcast_vocabulary(df, model_path)
    id_lists = column(ids_col).cast("array<long>")
    return with_batch_columns(
        df, id_lists, lambda batch: [get_vocabulary().decode(batch)], "text string"
    )


def _broadcast_vocabulary(df: DataFrame, model_path: str | None):
    model_bytes = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    _parse_model(model_bytes)
    return broadcast_lazy_singleton(df.sparkSession, Vocabulary, model_bytes)


def _parse_model(model_bytes: bytes):
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    if model.trainer_spec.model_type not in (
        model.trainer_spec.UNIGRAM,
        model.trainer_spec.BPE,
    ):
        raise ValueError("Only unigram and byte-pair models are supported")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    return model


class Vocabulary:
    """A SentencePiece model with lookup tables for batch encoding and decoding."""

    def __init__(self, model_bytes: bytes):
        model = _parse_model(model_bytes)
        spec = model.trainer_spec
        self._normalizer = SentencePieceProcessor(model_proto=model_bytes)
        self._unknown = spec.unk_id
        self._ids = {
            entry.piece: piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == entry.NORMAL
        }
        scores = {
            piece: model.pieces[piece_id].score for piece, piece_id in self._ids.items()
        }
        self._segmenter = (
            BpeSegmenter(scores)
            if spec.model_type == spec.BPE
            else UnigramSegmenter(scores)
        )
        self._remembered, self._packed_ids = BoundedCache(
            self._encode_stretch
        ), BoundedCache(self._pack_ids)

        # Byte pairs allowed within a piece. UTF-8 continuation bytes are always allowed, to avoid splitting characters.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for piece in map(str.encode, scores):
            self._joined[list(piece[:-1]), list(piece[1:])] = True

        surfaces = [_piece_to_bytes(entry, spec.unk_surface) for entry in model.pieces]
        self._byte_ids = {
            surfaces[i][0]: i
            for i, entry in enumerate(model.pieces)
            if entry.type == entry.BYTE
        }
        self._is_silent = np.array([not surface for surface in surfaces])
        # The second half of the table holds start-of-text surface forms, with the dummy prefix space stripped.
        has_prefix = [
            model.normalizer_spec.add_dummy_prefix and e.piece.startswith(SPACE_MARK)
            for e in model.pieces
        ]
        self._spellings = pa.array(
            surfaces + [text[start:] for text, start in zip(surfaces, has_prefix)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._normalizer.normalize(text) for text in texts.fill_null("").to_pylist()
        ]
        text_offsets, data = _get_string_buffers(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _binary_array(boundaries, data).dictionary_encode()
        packed = [
            (
                self._remembered[segment]
                if len(segment) <= _MAX_CACHED_BYTES
                else self._encode_stretch(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        byte_offsets, id_bytes = _get_string_buffers(
            pa.array(packed, pa.binary()).take(segments.indices)
        )
        ids = id_bytes.view(np.int32)
        offsets = (
            byte_offsets[np.searchsorted(boundaries, text_offsets)] // ids.itemsize
        )
        if not self._byte_ids:
            offsets, ids = self._merge_unknown_runs(offsets, ids)
        return list_array(offsets, ids, texts.is_null())

    def _encode_stretch(self, segment: bytes) -> bytes:
        return b"".join(
            [
                self._packed_ids[piece]
                for piece in self._segmenter.segment(segment.decode())
            ]
        )

    def _pack_ids(self, piece: str) -> bytes:
        if piece in self._ids or not self._byte_ids:
            return np.int32(self._ids.get(piece, self._unknown)).tobytes()
        return np.array(
            [self._byte_ids[byte] for byte in piece.encode()], np.int32
        ).tobytes()

    def _merge_unknown_runs(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = (ids != self._unknown) | (np.roll(ids, 1) != self._unknown)
        keep_mask[offsets[offsets < len(ids)]] = True
        return lengths_to_offsets(keep_mask)[offsets], ids[keep_mask]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_silent)
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        has_surface = ~self._is_silent[ids]
        offsets = lengths_to_offsets(has_surface)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[has_surface]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        byte_offsets, data = _get_string_buffers(self._spellings.take(ids))
        text_bytes = _binary_array(byte_offsets[offsets], data).to_numpy(
            zero_copy_only=False
        )
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes],
            pa.string(),
            mask=is_null,
        )


def _piece_to_bytes(entry, unk_text: str) -> bytes:
    if entry.type == entry.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    return (
        {entry.CONTROL: "", entry.UNKNOWN: unk_text}
        .get(entry.type, entry.piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a newly built (unsliced) string array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
