"""Vectorized NumPy operations on Arrow batches: byte buffers, word splitting and sliding windows."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**21

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

# Fixed cost added to each row's size, so that a batch of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 256


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    n_bytes: int = BATCH_BYTES,
    measure: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches of about `n_bytes` of `column`, exceeding that by at most one row."""
    pending, remaining_bytes = [], n_bytes
    for batch in batches:
        cumulative_bytes = lengths_to_offsets(
            measure(batch[column]).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                    )
                ),
                batch.num_rows,
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= cumulative_bytes[end] - cumulative_bytes[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], n_bytes
    if pending:
        yield pa.concat_batches(pending)


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Extract byte ranges from `data`. The ranges must be sorted and non-overlapping."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    return binary_array(data, bounds).take(np.arange(0, 2 * len(starts), 2))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values of each row."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters A-Z, leaving other bytes unchanged."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned integers."""
    bits = values.dtype.itemsize * 8
    for multiplier in (_MIX_1, _MIX_2):
        values = (values ^ (values >> bits // 2)) * (multiplier % 2**bits)
    return values ^ (values >> bits // 2)


def sequence_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row's 64-bit values."""
    positions = concat_ranges(
        np.ones(len(offsets) - 1, np.int64), np.diff(offsets)
    ).view(np.uint64)
    return row_sums(mix_bits(values + positions * _GOLDEN), offsets, np.uint64)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` unsigned integers by repeated doubling."""
    if len(values) < width:
        return values[:0]
    modulus = 2 ** (values.dtype.itemsize * 8)
    hashes, current_width = values, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-current_width] * pow(_GOLDEN, current_width, modulus)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * (_GOLDEN % modulus) + values[current_width:]
            current_width += 1
    return mix_bits(hashes)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and row index of each window of `width` elements that fits within one row."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def find_first_equal_windows(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return, for each window, the index in `starts` of the first window with the same codes.

    Hashes only select candidates, which are verified by comparing codes. Hash collisions are regrouped and retried.
    """
    hashes = window_hashes(mix_bits(codes.astype(np.uint64)), width)[starts]
    first_indices = np.arange(len(starts))
    unresolved = first_indices.copy()
    while len(unresolved):
        labels, _ = pd.factorize(hashes[unresolved])
        first_indices[unresolved] = unresolved[
            run_offsets(np.maximum.accumulate(labels))[labels]
        ]
        unresolved = unresolved[first_indices[unresolved] != unresolved]
        unresolved_starts = starts[unresolved]
        candidate_starts = starts[first_indices[unresolved]]
        is_collision = np.zeros(len(unresolved), bool)
        for offset in range(width):
            is_collision |= (
                codes[offset:][unresolved_starts] != codes[offset:][candidate_starts]
            )
        unresolved = unresolved[is_collision]
    return first_indices


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


class Words(NamedTuple):
    """Words delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        return slices(self.data, self.starts, self.ends)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. The codes are not comparable across batches."""
        return self.strings().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        offsets = lengths_to_offsets(n_chunks)
        positions = np.repeat(self.starts - 8 * offsets[:-1], n_chunks) + np.arange(
            0, 8 * offsets[-1], 8
        )
        chunks = sliding_uint64(self.data, "<")[positions]
        chunks[offsets[1:] - 1] <<= (-lengths & 7).view(np.uint64) * 8
        return sequence_hashes(chunks, offsets) + lengths.view(np.uint64)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split flattened texts on ASCII whitespace. `Words.offsets` holds the number of words before each text."""
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
