"""Vectorized tokenization and hashing of text batches within a task, avoiding per-word Python loops."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = string.whitespace.encode()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Constants from the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedTexts(NamedTuple):
    """A byte buffer of space-prefixed texts, with word offsets, word lengths and per-text word counts."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def iter_chunks(
    texts: pa.Array, limit: int = 2**20
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) chunks of about ``limit`` bytes. Texts are never split; nulls become empty."""
    start, num_bytes, chunk = 0, 0, []
    for text in texts.cast(pa.large_binary()).fill_null(b""):
        chunk.append(text.as_py())
        num_bytes += len(chunk[-1]) + 1
        if num_bytes >= limit or start + len(chunk) == len(texts):
            yield slice(start, start + len(chunk)), chunk
            start = start + len(chunk)
            num_bytes = 0
            chunk = []


def map_chunks(texts: pa.Array, func: Callable[[list[bytes]], pa.Array]) -> pa.Array:
    """Apply ``func`` to a batch of texts in chunks, so its memory use is independent of the batch size."""
    return pa.concat_arrays([func(chunk) for _, chunk in iter_chunks(texts)])


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a translation table for `split_words` that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def split_words(texts: list[bytes], translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts by applying the translation table and splitting on spaces."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
    )
    in_word = data != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return TokenizedTexts(
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading eight bytes at a time."""
    u64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    hashes = mix64(
        u64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(words.lengths, 8)]
    )
    hashes += words.lengths.astype(np.uint64) * _GAMMA
    long_word_idx = np.flatnonzero(words.lengths > 8)
    tail_block_counts = (words.lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_block_counts)
    offsets = 8 * (positions_in_runs(tail_block_counts) + 1)
    tail = (
        u64_view[words.starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(words.lengths[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(tail ^ mix64(offsets)))
    return hashes


def sliding_windows(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's sliding windows, as one array per window position, and the window count per text.

    A text with fewer than ``width`` values produces one zero-padded window; an empty text produces none.
    """
    pad_offsets = (width - 1) * np.arange(len(counts))
    padded = np.zeros(len(values) + (width - 1) * len(counts), values.dtype)
    padded[np.arange(len(values)) + np.repeat(pad_offsets, counts)] = values
    window_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    window_starts = np.repeat(
        run_offsets(counts) + pad_offsets, window_counts
    ) + positions_in_runs(window_counts)
    return [
        padded[position:][window_starts] for position in range(width)
    ], window_counts


def hash_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per window of word hashes (see `sliding_windows`) and the window count per text."""
    (combined, *remaining_hashes), window_counts = sliding_windows(
        hashes, counts, width
    )
    for position_hashes in remaining_hashes:
        combined *= _GAMMA
        combined += position_hashes
    return mix64(combined), window_counts


def sorted_unique_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order and the distinct count per text."""
    values = values.copy()
    starts = run_offsets(counts)
    for start, end in zip(starts.tolist(), (starts + counts).tolist(), strict=True):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[starts[counts > 0]] = True
    unique_idx = np.flatnonzero(is_run_start)
    return values[unique_idx], np.diff(
        np.searchsorted(unique_idx, starts + counts), prepend=0
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + _GAMMA
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given consecutive run lengths."""
    return np.cumsum(counts) - counts


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given consecutive run lengths."""
    return np.arange(counts.sum()) - np.repeat(run_offsets(counts), counts)


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's run index, given consecutive run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
