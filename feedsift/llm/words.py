"""Vectorized tokenization of Arrow batches into NumPy arrays, so that tasks avoid per-word Python loops."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Per-row overhead added to each text's size. It caps the row count of a slice of very short texts.
_ROW_BYTES = 512
# Maximum word length for vectorized hashing. Longer words are hashed one at a time.
_VECTOR_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on whole texts, about ``slice_bytes`` at a time to bound memory use.

    Additional columns are sliced at the same row boundaries.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return F.arrow_udf(apply_in_slices, DataType.fromDDL(return_type))


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Split the rows into consecutive slices, each exceeding ``slice_bytes`` by at most its last text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return [
        slice(start, end)
        for start, end in itertools.pairwise([0, *splits.tolist(), len(texts)])
    ]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric bytes. Expects lower-cased input, and treats all non-ASCII bytes as letters."""
    return (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, using sort-based deduplication."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Words:
    """Tokenized texts with ASCII letters lower-cased. Text i has the words in ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> Words:
        empty, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
        # Join first to allocate a new array: ascii_lower misreads a sliced array that has been cast.
        padded = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_string()).fill_null(""), space
        )
        data, text_offsets = to_utf8_bytes(pc.ascii_lower(padded))
        data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
        word_mask = is_word_byte(data)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, text_offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = splitmix64(
            self.packed(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _VECTOR_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ self.packed(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for i in pending:
            word_bytes = self.data[self.starts[i] : self.starts[i] + self.lengths[i]]
            hashes[i] = int.from_bytes(
                hashlib.blake2b(word_bytes, digest_size=8).digest()
            )
        return hashes

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack each byte range into a uint64. Lengths must be at least 1 and are capped at 8."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
