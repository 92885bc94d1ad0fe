"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The bytes of each text, one text at a time. Null counts as empty."""
    for text in texts:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to less than the limit plus the size of their last row."""
    starts = find_run_starts(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The length of each text in bytes. Null counts as empty."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit fingerprint of each word. Words lie between ASCII white space, and A to Z count as lower case."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The fingerprints of word sequences that have each grown by one word."""
    keys = sequences * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    keys += words
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(32)
    return keys


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which takes a much slower way for integers."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of lists without nulls, and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def build_list_column(
    elements: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """The reverse of ``flat_lists``."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, elements)
