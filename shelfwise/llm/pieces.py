"""SentencePiece BPE encoding and decoding using a prefix table, matching the SentencePiece library's output.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*: running BPE on
the pair's characters yields the same two pieces. Every prefix of a text therefore has one possible last piece. An
Aho-Corasick automaton finds the pieces ending at each position, the table stores the one that is compatible with
the preceding piece, and the ids are recovered by backtracking from the end.

Each row is processed independently, in full and without a shuffle, so duplicate rows and null document ids are
preserved. Null or empty texts encode to no token ids. Null or empty id lists decode to an empty string, and null
or out-of-vocabulary token ids decode as unknown pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Hashable
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from shelfwise import storage
from shelfwise.llm import arrays
from shelfwise.llm.batches import Columns, map_slices, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_SLICE_BYTES = 2 << 20
_MAX_CACHE_ENTRIES = 1 << 18

# Irregular whitespace, Unicode compatibility characters and control bytes, used to detect unsupported models.
_VALIDATION_TEXT = (
    "  The ﬁrst\ttokenizers,\n ①  ＡＢ naïve\x00\x01 internationalization 12345 𓀀 <s> "
)


class Tokenizer:
    """A tokenizer for a Spark session. Requires a BPE model with byte fallback and identity normalisation.

    ``model_path`` may be any location that Spark can read, and defaults to a file in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        location = (
            model_path
            or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
        )
        model = storage.read_bytes(spark, location)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize(_VALIDATION_TEXT) != f" {_VALIDATION_TEXT}".replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(f"{location} is not a model with identity normalisation.")
        self.end_id: int = processor.eos_id()
        self._model = spark.sparkContext.broadcast(model)

    @property
    def codec(self) -> PieceCodec:
        """The batch codec, for use inside Spark tasks."""
        return codec_of(self._model.value)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode documents into ``doc_id`` and ``ids``, without BOS or EOS tokens."""
        return map_texts(
            documents.select("doc_id", "text"),
            lambda batch: [batch["doc_id"], self.codec.encode(batch["text"])],
            "doc_id bigint, ids array<int>",
            _SLICE_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``."""
        return map_slices(
            encoded.select("doc_id", "ids"),
            lambda batch: [batch["doc_id"], self.codec.decode(batch["ids"])],
            "doc_id bigint, text string",
            lambda batch: pc.multiply(
                pc.list_value_length(batch["ids"]).fill_null(0), 4
            ),
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""

        def encode_and_decode(batch: pa.RecordBatch) -> Columns:
            ids = self.codec.encode(batch["text"])
            return [batch["doc_id"], ids, self.codec.decode(ids)]

        schema = "doc_id bigint, ids array<int>, decoded string"
        return map_texts(
            documents.select("doc_id", "text"), encode_and_decode, schema, _SLICE_BYTES
        )


class PieceCodec:
    """Encoding and decoding tables for one model.

    SentencePiece is only used to load and validate the model. Pieces use plain spaces instead of the space marker.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocab_size = processor.get_piece_size()
        self._unknown = processor.unk_id()
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids = [self._unknown] * 256
        surfaces = []
        for piece_id in range(vocab_size):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )

        self._automaton = ahocorasick.Automaton()
        self._inside_pieces = np.zeros((256, 256), bool)
        self._inside_pieces[:, 0x80:0xC0] = True
        initial_surfaces = list(surfaces)
        for piece, piece_id in self._ids.items():
            initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
            if self._merged(piece) == [piece]:
                self._automaton.add_word(piece, piece)
                piece_bytes = list(surfaces[piece_id])
                self._inside_pieces[piece_bytes[:-1], piece_bytes[1:]] = True
        self._automaton.make_automaton()

        # The second half holds each piece's start-of-text form, without the leading space that encoding adds.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._pairs, self._segments = _BoundedCache(self._compatible), _BoundedCache(
            self._encode_segment
        )
        if self.encode(pa.array([_VALIDATION_TEXT])).to_pylist() != [
            processor.encode(_VALIDATION_TEXT)
        ]:
            raise ValueError("The model is not a BPE model with byte fallback.")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts into ids, splitting at boundaries no piece can span and encoding each distinct segment once."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = arrays.get_bytes_and_offsets(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_pieces.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = arrays.to_binary_array(data, boundaries).dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            list(map(self._segments.__getitem__, unique_segments)), pa.large_binary()
        )
        ids, id_offsets = arrays.get_bytes_and_offsets(
            packed_ids.take(segments.indices)
        )
        return arrays.to_list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids into text, replacing every invalid UTF-8 byte with U+FFFD."""
        vocab_size = len(self._is_silent)
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        control_idx = np.flatnonzero(self._is_silent[ids])
        # A control token ends a byte sequence, so replace a continuation byte after it with 0xFF to keep it invalid.
        next_idx = control_idx[control_idx + 1 < len(ids)] + 1
        ids[next_idx[np.isin(ids[next_idx], self._byte_ids[0x80:0xC0])]] = (
            self._byte_ids[0xFF]
        )
        ids = np.delete(ids, control_idx)
        offsets = offsets - np.searchsorted(control_idx, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        text_bytes = pc.binary_join(
            arrays.to_list_array(self._surfaces.take(ids), offsets),
            pa.scalar(b"", pa.large_binary()),
        )
        try:
            return text_bytes.cast(pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])

    def last_pieces(self, text: str) -> list[str]:
        """Build the prefix table: entry ``i`` is the last piece of ``text[:i + 1]``, or ``text[i]`` if unknown."""
        table = list(text)
        last_resolved = -1
        is_compatible = self._pairs
        for end, piece in self._automaton.iter(text):
            if end != last_resolved:
                previous_end = end - len(piece)
                # Matches arrive longest first, so a single character is the only remaining candidate.
                if (
                    previous_end < 0
                    or previous_end == end - 1
                    or is_compatible[table[previous_end], piece]
                ):
                    table[end], last_resolved = piece, end
        return table

    def _encode_segment(self, segment: bytes) -> bytes:
        table = self.last_pieces(segment.decode())
        ids = array("i")
        end = len(table) - 1
        while end >= 0:
            piece = table[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1].tobytes()

    def _compatible(self, pair: tuple[str, str]) -> bool:
        return self._merged("".join(pair)) == list(pair)

    def _merged(self, text: str) -> list[str]:
        """Run reference BPE on one or two pieces: merge the highest-scoring adjacent pairs, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_score = max(scores)
            if best_score == -inf:
                break
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts


class _BoundedCache(dict):
    """A memoisation cache that is cleared when full. Uses half the memory of an LRU cache."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._function(key)
        return result


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """Return the codec for a serialised model, cached per process."""
    return PieceCodec(model)
