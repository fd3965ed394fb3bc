"""Count co-occurrences of integer-encoded items without shuffling individual pairs.

Items are partitioned into blocks. For each block, a group's members that follow its first item in that block are
packed and shuffled once. Each block counts co-occurrences locally and returns only pairs that can reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelreach.operators.packs import group_indices_by_block, pack, unpack

_COOCCURRENCES_PER_SORT = 2**20


class ItemEncoding(NamedTuple):
    """Layout of the integer codes that identify items.

    Attributes:
        bits: Maximum bit width of a code.
        credit_bits: Number of low bits holding the item's credit, an upper bound on co-occurrences not counted here.
        first_busy: Lowest code of a hot item. Hot items are salted across all blocks, each counting a subset of groups.
    """

    bits: int
    credit_bits: int
    first_busy: int


def count_cooccurrences(
    groups: DataFrame, encoding: ItemEncoding, num_blocks: int, min_shared: int
) -> DataFrame:
    """Return ``code, other_code, ordinary`` for pairs whose count plus credit can reach ``min_shared``.

    ``groups`` has the sorted arrays ``items`` and ``others`` to pair up, a ``salt`` below ``num_blocks``, and a
    ``giant`` flag for groups whose pairs add zero to the count. Only pairs with ``code < other_code`` are returned.
    A pair of hot items yields several rows of partial counts, which must be summed.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "block": "int32",
                "items": "binary",
                "lengths": "binary",
                "others": "binary",
            }
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_pack_groups(batch, encoding, num_blocks)), schema
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if payloads := [row for batch in batches for row in batch.to_pylist()]:
            yield from _count_block_pairs(payloads, encoding, min_shared)

    packed = groups.mapInArrow(
        serialize_batches, "block int, items binary, lengths binary, others binary"
    )
    return packed.repartitionById(num_blocks, "block").mapInArrow(
        count, "code long, other_code long, ordinary long"
    )


def _pack_groups(
    groups: pa.RecordBatch, encoding: ItemEncoding, num_blocks: int
) -> Iterator[dict]:
    """Yield a payload per block with each group's delta-encoded ``others`` and the suffix length paired per item."""
    items, others = (groups[name].flatten().to_numpy() for name in ("items", "others"))
    num_items, num_others = (
        groups[name].value_lengths().to_numpy() for name in ("items", "others")
    )
    group, other_group = (
        np.repeat(np.arange(len(groups)), lengths)
        for lengths in (num_items, num_others)
    )
    starts = np.searchsorted(
        (other_group << encoding.bits) + others,
        (group << encoding.bits) + items,
        side="right",
    )
    lengths = np.cumsum(num_others)[group] - starts
    items, group, starts, lengths = (
        column[lengths > 0] for column in (items, group, starts, lengths)
    )
    is_oversized = groups["giant"].to_numpy(zero_copy_only=False)[group]
    salt = groups["salt"].to_numpy()[group] * (items >= encoding.first_busy)
    for block, indices in group_indices_by_block(
        ((items >> encoding.credit_bits) + salt) % num_blocks
    ):
        is_group_start = np.diff(group[indices], prepend=-1) > 0
        suffixes = others[
            _concat_ranges(
                starts[indices[is_group_start]], lengths[indices[is_group_start]]
            )
        ]
        yield {
            "block": block,
            "items": pack(
                4 * items[indices] + 2 * is_group_start + is_oversized[indices]
            ),
            "lengths": pack(lengths[indices]),
            "others": pack(_low_bits(np.diff(suffixes, prepend=0), encoding.bits)),
        }


def _count_block_pairs(
    rows: list[dict], encoding: ItemEncoding, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Unpack one block's rows and yield candidate pair counts, processing the items in chunks."""
    dtype = np.min_scalar_type(-(1 << encoding.bits))
    others = np.concatenate(
        [
            _low_bits(np.cumsum(unpack(row["others"])), encoding.bits).astype(dtype)
            for row in rows
        ]
    )
    flagged, lengths = (
        np.concatenate([unpack(row[name]) for row in rows])
        for name in ("items", "lengths")
    )
    starts = np.cumsum(lengths * (flagged >> 1 & 1)) - lengths
    order = np.argsort(flagged)
    flagged = flagged[order]
    starts = starts[order]
    lengths = lengths[order]
    items, first_idx, item_idx = np.unique(
        flagged >> 2, return_index=True, return_inverse=True
    )
    chunk_ids = (np.cumsum(lengths) - lengths)[first_idx] // _COOCCURRENCES_PER_SORT
    item_keys = (item_idx << encoding.bits + 1) + (flagged & 1)
    for start, stop in pairwise(
        [*first_idx[np.diff(chunk_ids, prepend=-1) > 0], len(flagged)]
    ):
        other_codes = others[
            _concat_ranges(starts[start:stop], lengths[start:stop])
        ].astype(np.int64)
        pair_keys = np.sort(
            np.repeat(item_keys[start:stop], lengths[start:stop]) + 2 * other_codes
        )
        run_starts = np.flatnonzero(np.diff(pair_keys >> 1, prepend=-1))
        counts = np.diff(
            np.cumsum(1 - (pair_keys & 1))[
                np.append(run_starts[1:], len(pair_keys)) - 1
            ],
            prepend=0,
        )
        pairs = pair_keys[run_starts] >> 1
        item = items[pairs >> encoding.bits]
        other = _low_bits(pairs, encoding.bits)
        max_uncounted = np.minimum(
            _low_bits(item, encoding.credit_bits),
            _low_bits(other, encoding.credit_bits),
        )
        mask = (counts + max_uncounted >= min_shared) | (item >= encoding.first_busy)
        yield pa.record_batch(
            {"code": item[mask], "other_code": other[mask], "ordinary": counts[mask]}
        )


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & ((1 << bits) - 1)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
