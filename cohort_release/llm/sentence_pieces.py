"""SentencePiece encoding and decoding using suffix-array matching.

Each task concatenates the distinct words in a batch and builds a suffix array. A binary search per vocabulary
piece finds all its occurrences, which are sorted by position and reduced to one path per word by edge relaxation.
The ``sentencepiece`` package is used only to load the model and apply its character normalization.
"""

import codecs
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cohort_release.llm.arrays import (
    WordBatch,
    to_binary_array,
    to_ragged_bytes,
    chunk_slices,
    lengths_to_offsets,
    to_strings,
    take_rows,
)
from cohort_release.llm.frames import (
    map_texts,
    read_tokenizer_file,
    build_output_schema,
)
from cohort_release.llm.lattice import Lattice, Vocabulary, build_lattices
from cohort_release.llm.relaxation import UnigramSegmenter, BpeSegmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
DECODE_BATCH_IDS = 1024**2

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX, _REMOVE_SPACES = 3, 3, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_TEXT = " ⁇ "


class PieceModel:
    """A unigram or BPE model with optional byte fallback. User-defined and unused pieces are not supported."""

    def __init__(self, path: str | None = None):
        self.content = read_tokenizer_file(path, DEFAULT_MODEL)
        processor = SentencePieceProcessor(model_proto=self.content)
        fields = list(_fields(self.content))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for field, value in fields if field == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self.kind = trainer.get(_MODEL_TYPE, _UNIGRAM)
        self.adds_space = bool(normalizer.get(_DUMMY_PREFIX, True))
        self.removes_spaces = bool(normalizer.get(_REMOVE_SPACES, True))
        self.types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field, value in fields
            if field == _PIECES
        ]
        if self.kind not in (_UNIGRAM, _BPE) or not set(self.types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self.names = [
            processor.id_to_piece(piece_id) for piece_id in range(len(self.types))
        ]
        self.scores = [
            processor.get_score(piece_id) for piece_id in range(len(self.types))
        ]
        self.unknown = processor.unk_id()
        self.pieces = {
            piece_id: name
            for piece_id, name in enumerate(self.names)
            if self.types[piece_id] == _NORMAL
        }
        self.byte_ids = (
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
            if _BYTE in self.types
            else []
        )


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return each row's ``keep_cols`` and the SentencePiece token ``ids`` of its full text.

    Null or empty text produces no ids. Duplicate rows are preserved, and other columns are ignored.
    """
    return map_texts(documents, keep_cols, text, _Encoder(model), "ids array<int>")


def decode_ids(
    encoded: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    ids: str = "ids",
) -> DataFrame:
    """Return each row's ``keep_cols`` and the ``text`` decoded from its token ids.

    Control ids and null arrays decode to empty text. Null and out-of-vocabulary ids decode as the unknown
    piece. Each fallback byte that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    schema = build_output_schema(encoded, keep_cols, "text string")
    decode = _Decoder(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                [*batch.columns[: len(keep_cols)], decode(batch[ids])], schema.names
            )
            for batch in batches
        )

    return encoded.select(*dict.fromkeys([*keep_cols, ids])).mapInArrow(
        decode_batches, schema
    )


def encode_and_decode(
    documents: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Round-trip each text in one pass, returning ``ids`` and the ``decoded`` text to show any information loss."""
    encode, decode = _Encoder(model), _Decoder(model)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encode(texts)
        return [ids, decode(ids)]

    return map_texts(
        documents, keep_cols, text, round_trip, "ids array<int>, decoded string"
    )


class _Encoder:
    def __init__(self, model: PieceModel):
        self._normalizer = SentencePieceProcessor(model_proto=model.content)
        self._rule = (BpeSegmenter if model.kind == _BPE else UnigramSegmenter)(
            model.pieces, model.scores, model.unknown
        )
        self._vocabulary = Vocabulary(self._rule.pieces, model.unknown)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._spans_words = any(
            SPACE in piece.lstrip(SPACE) for piece in model.pieces.values()
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words = self._words(texts)
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for _, lattice in build_lattices(
            words.distinct.cast(pa.large_string()), self._vocabulary
        ):
            path_ids, starts = self._spell(
                lattice, lattice.path(self._rule.relax(lattice))
            )
            ids.append(path_ids)
            counts.append(np.diff(np.searchsorted(starts, lattice.word_offsets)))
        values, offsets = words.concatenate(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)]

    def _words(self, texts: pa.Array) -> WordBatch:
        """Normalize texts, then split before each run of spaces unless any piece crosses a word boundary."""
        data, offsets = to_ragged_bytes(
            pa.array(
                map(self._normalizer.normalize, to_strings(texts)), pa.large_string()
            )
        )
        is_word_start = np.zeros(len(data), bool)
        if not self._spans_words:
            first, second, third = SPACE.encode()
            is_word_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        return WordBatch(data, offsets, is_word_start)

    def _spell(
        self, lattice: Lattice, path: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the path's token ids and start offsets.

        Unknown characters use byte fallback if available; otherwise each run collapses into one unknown id.
        """
        ids = lattice.piece[path].astype(np.int32)
        starts = lattice.start[path]
        is_unknown = ids == self._vocabulary.unknown
        if not len(self._byte_ids):
            is_continuation = np.append(
                False, is_unknown[1:] & is_unknown[:-1]
            ) & ~np.isin(starts, lattice.word_offsets)
            return ids[~is_continuation], starts[~is_continuation]
        code_points = lattice.text[starts[is_unknown]]
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(ids, widths)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, widths)] = self._byte_ids[utf8]
        return ids, np.repeat(starts, widths)


class _Decoder:
    def __init__(self, model: PieceModel):
        surfaces = [
            model.pieces.get(piece_id, "").replace(SPACE, " ").encode()
            for piece_id in range(len(model.names))
        ]
        surfaces[model.unknown] = _UNKNOWN_TEXT.encode()
        for byte, piece_id in enumerate(model.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = to_ragged_bytes(pa.array(surfaces, pa.large_binary()))
        self._widths = np.diff(self._surfaces[1])
        self._opens_word = np.array([name.startswith(SPACE) for name in model.names])
        self._unknown = model.unknown
        self._adds_space = model.adds_space
        self._removes_spaces = model.removes_spaces

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = chunk_slices(lengths, DECODE_BATCH_IDS)
        return pa.concat_arrays(
            [
                self._texts(
                    id_lists[chunk].flatten(), lengths_to_offsets(lengths[chunk])
                )
                for chunk in chunks
            ]
        )

    def _texts(self, values: pa.Array, offsets: np.ndarray) -> pa.Array:
        ids = values.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._widths)), ids, self._unknown)
        data, id_offsets = take_rows(*self._surfaces, ids)
        rows = zip(
            to_binary_array(data, id_offsets[offsets]).to_pylist(),
            np.split(ids, offsets[1:-1]),
        )
        texts = (
            text[self._added_spaces(row_ids) :].decode(errors="replace_each_byte")
            for text, row_ids in rows
        )
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the normalizer rather than the original text."""
        num_spaces = 0
        for piece_id in ids if self._adds_space or self._removes_spaces else ():
            if self._widths[piece_id]:
                num_spaces += int(self._opens_word[piece_id])
                if not (
                    self._removes_spaces
                    and self._opens_word[piece_id]
                    and self._widths[piece_id] == 1
                ):
                    break
        return num_spaces


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: ints for varints, bytes for other wire types."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[offset : offset + size]
            offset += size
