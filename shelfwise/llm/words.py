"""Tokenize a batch of texts into word offsets in a single byte buffer, avoiding a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm import arrays

# Lookup tables marking word bytes: everything except ASCII whitespace, or everything except non-alphanumeric ASCII.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedBatch:
    """Tokenized texts with batch-wide word indices: text ``i`` spans words ``firsts[i]:firsts[i + 1]``.

    Word ``w`` is ``raw[starts[w]:ends[w]]``. If ``fold_case`` is set, ASCII letters are lowercased first.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NOT_SPACE, fold_case: bool = False
    ):
        data, offsets = arrays.get_bytes_and_offsets(
            pc.binary_replace_slice(texts, 0, 0, " ")
        )
        raw = data.tobytes() + b" " * 8
        self.raw = raw.lower() if fold_case else raw
        in_word = np.frombuffer(raw.translate(alphabet), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = offsets[:-1] + 1
        self.firsts = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = self.hash_bytes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * arrays.concat_ranges(1, extra_chunks)
        chunk_hashes = self.hash_bytes(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, arrays.lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def hash_bytes(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each byte range using its length and at most its first eight bytes."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)
        prefixes = uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        return arrays.mix64(
            prefixes + lengths.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within a single text."""
        return arrays.concat_ranges(
            self.firsts[:-1], np.maximum(self.counts - size + 1, 0)
        )

    def run_hashes(
        self, start_indices: np.ndarray, size: np.ndarray | int
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of each n-gram of ``size`` words, in constant time per n-gram."""
        prefix_sums, inverse_powers = self._polynomial
        return arrays.mix64(
            (prefix_sums[start_indices + size] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def joined(self, start_indices: np.ndarray, size: np.ndarray) -> pa.Array:
        """Return each n-gram as a space-separated byte string."""
        return self.join(arrays.concat_ranges(start_indices, size), size)

    def join(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``word_indices`` into space-separated byte strings, with group sizes from ``counts``."""
        words = self.take(word_indices)
        return pc.binary_join(
            arrays.to_list_array(words, arrays.lengths_to_offsets(counts)),
            pa.scalar(b" ", words.type),
        )

    def take(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at ``word_indices`` as byte strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.raw))
        return arrays.to_binary_array(np.frombuffer(self.raw, np.uint8), offsets).take(
            2 * word_indices
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), _HASH_MULTIPLIER, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(len(self), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
        )
