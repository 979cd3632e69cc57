"""Vectorized word tokenization and rolling hashes, computed on UTF-8 bytes with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in chunks of about this size, which bounds the temporary arrays and keeps them in cache.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: their cumulative sum with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer as an Arrow binary array without copying the data. Offsets are in bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Chunk:
    """The texts in the `rows` slice of a batch. Text i is stored in `data[offsets[i]:offsets[i + 1]]`."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Chunk":
        """Return a copy with ASCII letters lowercased."""
        return replace(
            self, data=self.data + (self.data - ord("A") < 26) * np.uint8(32)
        )

    def blanks(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | (self.data - 0x09 <= 4)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Short ranges are vectorized, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = ends - starts
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_BYTES))
        for offset in range(8, _SHORT_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    uint64_view[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        long_indices = np.flatnonzero(lengths > _SHORT_BYTES)
        view = memoryview(padded)
        bounds = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
        hashes[long_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds),
            np.uint64,
            len(long_indices),
        )
        return mix64(hashes)

    def fragments(
        self, split_mask: np.ndarray
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Split the texts before each byte marked in `split_mask` and dictionary-encode the fragments.

        Returns the distinct fragments, each fragment's dictionary index, and the offset of each text's first fragment.
        """
        dictionary, indices, fragment_offsets = self.arrow_fragments(split_mask)
        return (
            dictionary.to_numpy(zero_copy_only=False).tolist(),
            indices,
            fragment_offsets,
        )

    def arrow_fragments(
        self, split_mask: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Like `fragments`, but return the distinct fragments as an Arrow array."""
        split_mask = np.append(split_mask, True)
        split_mask[self.offsets] = True
        bounds = np.flatnonzero(split_mask)
        encoded = binary_array(self.data, bounds).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(bounds, self.offsets),
        )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Yield whole texts in chunks of about `chunk_bytes`. Longer texts get their own chunk; nulls become empty."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        bounds = offsets[start : end + 1]
        yield Chunk(slice(start, end), data[bounds[0] : bounds[-1]], bounds - bounds[0])
        start = end


def to_single_chunk(texts: pa.Array) -> Chunk:
    """Return all texts as one chunk, or an empty chunk if there are none."""
    return next(
        iter_chunks(texts, texts.nbytes),
        Chunk(slice(0, 0), np.zeros(0, np.uint8), np.zeros(1, np.int64)),
    )


class Words:
    """The words of a chunk, indexed consecutively across its texts.

    `starts` and `ends` are their byte ranges. Text i has `counts[i]` words, starting at index `first[i]`.
    """

    def __init__(self, chunk: Chunk):
        is_word_byte = ~chunk.blanks()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[chunk.offsets] = False
        self.chunk = chunk
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, chunk.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.chunk)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.chunk.hash_bytes(self.starts, self.ends)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_BASE, _INVERSE_BASE)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers

    def rolling_hashes(
        self, starts: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Return a signed 64-bit hash of the `length` words from each start, in constant time per window."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        ).view(np.int64)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.first])
