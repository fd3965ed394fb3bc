"""Hash partitioning of shingle sets into segments.

Two sets that meet a Jaccard similarity threshold differ in a bounded number of shingles. Once all shingles
are hashed into segments, a segment in which the two sets differ proves one difference, and a segment in
which they still differ after deleting any one shingle proves two. A set therefore finds all its matches by
probing enough segments to exceed that bound (Deng, Li, Wen and Feng, 2015).

Sets are comparable only if they have the same number of segments, so they are grouped into size bands. Band b
covers sizes in (2**(b - 1), 2**b], and a pair is compared in the band of its smaller set. Each set is placed
in its own band, and also in the next lower band if it could have a match there.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelreach.llm.arrays import (
    WHITE_SPACE,
    build_translation_table,
    mix64,
    run_offsets,
    run_indices,
    positions_in_runs,
    sorted_unique_per_text,
    split_words,
    hash_windows,
    hash_words,
)

_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, lower_case=True)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``) and minimum Jaccard similarity (``percent``) for two texts to match.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle width is a
    single shingle. A text that is null or has no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 50 to 100 percent"
            )


class Segments(NamedTuple):
    """The placements (text-band pairs) of a batch of texts, and their segments in placement order."""

    set_sizes: np.ndarray
    # Per placement: text index, lower-band flag, segment count, and differences needed to rule out a match.
    text: np.ndarray
    visiting: np.ndarray
    counts: np.ndarray
    needed: np.ndarray
    # Per segment: placement index, signature (a hash of band, segment number and content), and shingle count.
    placement: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    # Per shingle of each placement: hash and segment index. Subtracting the hash deletes it from the signature.
    shingles: np.ndarray
    segment: np.ndarray


def partition_shingles(texts: list[bytes], config: SimilarityConfig) -> Segments:
    """Hash-partition each text's shingles into the segments of its size bands."""
    words = split_words(texts, _TRANSLATION_TABLE)
    percent = config.percent
    hashes, set_sizes = sorted_unique_per_text(
        *hash_windows(hash_words(words), words.counts, config.words)
    )

    own_band = _size_band(set_sizes)
    min_match_size = -(-set_sizes * percent // 100)
    in_lower_band, text_idx = np.nonzero(
        [set_sizes > 0, _size_band(min_match_size) < own_band]
    )
    band = own_band[text_idx] - in_lower_band
    size = set_sizes[text_idx]
    max_match_size = np.where(in_lower_band, 1 << band, size * 100 // percent)
    required_diffs = (size + max_match_size) * (100 - percent) // (100 + percent) + 1
    # Allocate 20% more segments than the band's largest set needs, so that frequent ones can be skipped.
    segment_counts = (1 << band) * 6 * (100 - percent) // (5 * percent) + 3

    shingles = hashes[
        np.repeat(run_offsets(set_sizes)[text_idx], size) + positions_in_runs(size)
    ]
    high_bits = (shingles >> np.uint64(32)).view(np.int64)
    segment_idx = np.repeat(run_offsets(segment_counts), size) + (
        high_bits * np.repeat(segment_counts, size) >> 32
    )
    placement = run_indices(segment_counts)
    signatures = mix64((band[placement] << 40) + positions_in_runs(segment_counts))
    np.add.at(signatures, segment_idx, shingles)
    segment_sizes = np.bincount(segment_idx, minlength=len(signatures))
    return Segments(
        set_sizes,
        text_idx,
        in_lower_band,
        segment_counts,
        required_diffs,
        placement,
        signatures,
        segment_sizes,
        shingles,
        segment_idx,
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
