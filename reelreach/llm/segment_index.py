"""Candidate generation for the shingle similarity join, using an inverted index of segments.

This runs in two passes. The first counts shared segments across the whole corpus. A text with enough
unique segments is guaranteed to differ too much from every other text to match, so it is pruned.
The second indexes only the remaining texts with their one-deletion neighbourhoods and selects their cheapest probes.
Hash collisions make segments look shared, so they can add false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reelreach.llm.arrays import (
    iter_chunks,
    map_chunks,
    mix64,
    run_indices,
    positions_in_runs,
    run_start_mask,
)
from reelreach.llm.frames import checkpoint_and_release
from reelreach.llm.segments import SimilarityConfig, partition_shingles
from reelreach.operators.joins import allow_skew_split
from reelreach.operators.packs import group_indices_by_block
from reelreach.session import get_shuffle_partitions

# One segment in the counting pass. The lowest bit of the owner flags a visiting placement, and the lowest bit
# of the signature flags a segment that is already known to be shared.
_ENTRY_DTYPE = np.dtype([("owner", "<i8"), ("signature", "<u4")])
_SHINGLES_PER_BUCKET = 2**20
# Only shared segments reach the second shuffle, so one count group can handle this many buckets.
_BUCKETS_PER_COUNT_GROUP = 8
_CENSUS_CHUNK_BYTES = 2**22
# Unrelated texts all have the empty segment in common, so it is probed only as a last resort.
_EMPTY_SEGMENT_COST = 2.0**40


def text_fingerprint(text: Column) -> Column:
    """Hash a text to its key in the counting pass. Exact duplicates share a key, so they count as one owner."""
    return shiftright(xxhash64(coalesce(text, lit(""))), 1)


def shingle_set_summary(text: Column, similarity: SimilarityConfig) -> Column:
    """Return ``n_shingles`` and how many ``home`` and ``away`` segments can be shared before a match is possible."""

    def summarise_chunk(texts: list[bytes]) -> pa.Array:
        segments = partition_shingles(texts, similarity)
        non_empty_counts = np.bincount(
            segments.placement[segments.sizes > 0], minlength=len(segments.text)
        )
        slack = np.zeros((2, len(texts)), np.int64)
        slack[segments.visiting, segments.text] = non_empty_counts - segments.needed
        return pa.StructArray.from_arrays(
            [segments.set_sizes, *slack], ["n_shingles", "home", "away"]
        )

    @arrow_udf("struct<n_shingles: long, home: long, away: long>")
    def summarise(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, summarise_chunk)

    return summarise(text)


def count_shared_segments(
    docs: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return ``key, shared_home, shared_away``: upper bounds on the segments each text shares with any other.

    Segments are packed into 12-byte entries and shuffled to fixed-size buckets. The number of buckets is derived
    from ``n_shingles``, the corpus total. Shared segments are then packed into 8-byte entries and shuffled to
    their text's count group (``tally``), so each text gets one row however many buckets its shared segments span.
    Texts with no shared segments are omitted.
    """
    n_buckets = n_shingles // _SHINGLES_PER_BUCKET + 1
    n_count_groups = max(
        n_buckets // _BUCKETS_PER_COUNT_GROUP, get_shuffle_partitions(docs.sparkSession)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
            for rows, texts in iter_chunks(
                batch["text"].take(first_indices), _CENSUS_CHUNK_BYTES
            ):
                yield _pack_segments(keys[rows], texts, similarity, n_buckets)

    def find_shared_in_bucket(packs: pa.Table) -> pa.Table:
        return _find_texts_sharing_segments(packs, n_count_groups)

    keyed_docs = docs.select(text_fingerprint(col("text")).alias("key"), "text")
    packs = keyed_docs.mapInArrow(pack_batches, "bucket long, entries binary")
    shared_owners = packs.groupBy("bucket").applyInArrow(
        find_shared_in_bucket, "tally long, owners binary"
    )
    return shared_owners.groupBy("tally").applyInArrow(
        _count_shared, "key long, shared_home long, shared_away long"
    )


def build_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the segments and one-deletion neighbours of ``node, text`` rows that another text could probe.

    Posting lists are keyed by ``signature, deleted``. Each row also includes the lengths of its signature's
    two lists, ``whole`` and ``neighbours``, and their smallest node ID, ``first``.
    """

    def build_entries(deleted: bool) -> DataFrame:
        def generate_entry_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in iter_chunks(batch["text"]):
                    yield _build_index_entries(
                        batch["node"].to_numpy()[rows], chunk, similarity, deleted
                    )

        schema = "node long, visiting boolean, spare int, segment int, signature long, empty boolean"
        return (
            texts.select("node", "text")
            .mapInArrow(generate_entry_batches, schema)
            .withColumn("deleted", lit(deleted))
        )

    segments = build_entries(deleted=False)
    # Neighbours are only probed by whole segments, so a semi join on those signatures drops nearly all of them.
    segment_signatures = allow_skew_split(segments.select("signature").distinct())
    postings = checkpoint_and_release(
        segments.unionByName(
            build_entries(deleted=True).join(
                segment_signatures, "signature", "left_semi"
            )
        ),
        "postings",
    )
    posting_stats = postings.groupBy("signature").agg(
        count_if(~col("deleted")).alias("whole"),
        count_if("deleted").alias("neighbours"),
        F.min("node").alias("first"),
    )
    return checkpoint_and_release(
        postings.join(
            allow_skew_split(posting_stats.filter("whole + neighbours > 1")),
            "signature",
        ),
        "index",
    )


def select_cheapest_probes(index: DataFrame) -> DataFrame:
    """Return ``node, signature, deleted, first``: posting lists that together cover all matches of each node.

    Each segment has two probe steps, and each step guarantees one difference from any text it does not find.
    Step 1 looks up the segment among the segments. Step 2 looks it up among the neighbours, and its own
    neighbours among the segments. The cost of a step is the number of postings it matches. The ``spare`` most
    expensive steps are skipped, and a segment's step 2 is always skipped before its step 1.
    """

    def build_probe(step: int, deleted: bool, cost: Column) -> Column:
        weighted_cost = cost * when(col("empty"), _EMPTY_SEGMENT_COST).otherwise(1.0)
        return struct(
            lit(step).alias("step"),
            lit(deleted).alias("deleted"),
            weighted_cost.alias("cost"),
        )

    segment_probes = array(
        build_probe(1, False, col("whole") - 1), build_probe(2, True, col("neighbours"))
    )
    neighbour_probes = array(build_probe(2, False, col("whole")))
    entry_columns = ["node", "visiting", "spare", "segment", "signature", "first"]
    exploded_probes = inline(
        when(col("deleted"), neighbour_probes).otherwise(segment_probes)
    )
    probes = index.repartition("node").select(*entry_columns, exploded_probes)

    segment_window = Window.partitionBy("node", "visiting", "segment")
    step1_cost, step2_cost = (
        F.sum(when(col("step") == step, col("cost")).otherwise(0)).over(segment_window)
        for step in (1, 2)
    )
    costed_probes = probes.withColumn(
        "price",
        when(col("step") == 1, step1_cost).otherwise(greatest(step1_cost, step2_cost)),
    )
    cost_desc_window = Window.partitionBy("node", "visiting").orderBy(
        desc("price"), desc("step"), "segment"
    )
    ranked_probes = costed_probes.withColumn(
        "rank", dense_rank().over(cost_desc_window)
    )
    selected_probes = ranked_probes.filter(
        (col("rank") > col("spare")) & (col("cost") > 0)
    )
    return checkpoint_and_release(
        selected_probes.select("node", "signature", "deleted", "first"), "probes"
    )


def _pack_segments(
    keys: np.ndarray, texts: list[bytes], similarity: SimilarityConfig, n_buckets: int
) -> pa.RecordBatch:
    """Pack the non-empty segments of distinct texts into one row per bucket."""
    segments = partition_shingles(texts, similarity)
    non_empty_indices = np.flatnonzero(segments.sizes)
    non_empty_indices = non_empty_indices[
        np.argsort(segments.signatures[non_empty_indices])
    ]
    signatures = segments.signatures[non_empty_indices]
    placement = segments.placement[non_empty_indices]
    # A segment that repeats within this chunk is already known to be shared. One entry goes to its usual bucket
    # and the rest are salted, to avoid skew from a hot segment such as one found in a third of the corpus.
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(signatures)), append=len(signatures)
    )
    hashes = mix64(signatures + positions_in_runs(run_lengths).astype(np.uint64))
    entries = np.empty(len(hashes), _ENTRY_DTYPE)
    entries["owner"] = 2 * keys[segments.text[placement]] + segments.visiting[placement]
    entries["signature"] = 2 * (hashes >> np.uint64(33)) + np.repeat(
        run_lengths > 1, run_lengths
    )

    bucket = (hashes % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket)
    starts = np.flatnonzero(run_start_mask(bucket[order]))
    offsets = (np.append(starts, len(order)) * _ENTRY_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries[order].tobytes())]
    packs = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"bucket": bucket[order[starts]], "entries": packs})


def _find_texts_sharing_segments(packs: pa.Table, n_count_groups: int) -> pa.Table:
    """Return the owners of bucket entries flagged as shared or matching another owner's, one row per count group."""
    entries = np.frombuffer(b"".join(packs["entries"].to_pylist()), _ENTRY_DTYPE)
    order = np.argsort(entries["signature"])
    owners = entries["owner"][order]
    signatures = entries["signature"][order]
    starts = np.flatnonzero(run_start_mask(signatures >> 1))
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared = has_multiple_owners[
        run_indices(np.diff(starts, append=len(owners)))
    ] | (signatures % 2 == 1)
    shared_owners = np.sort(owners[is_shared])
    rows = [
        {"tally": count_group, "owners": shared_owners[indices].tobytes()}
        for count_group, indices in group_indices_by_block(
            (shared_owners >> 1) % n_count_groups
        )
    ]
    return pa.Table.from_pylist(rows, pa.schema({"tally": "int64", "owners": "binary"}))


def _count_shared(packs: pa.Table) -> pa.Table:
    """Count the shared home and away entries for each text in this count group."""
    shared_owners = np.frombuffer(
        b"".join(packs["owners"].to_pylist()), _ENTRY_DTYPE["owner"]
    )
    owners, entry_counts = np.unique(shared_owners, return_counts=True)
    keys, key_indices = np.unique(owners >> 1, return_inverse=True)
    shared_counts = np.zeros((2, len(keys)), np.int64)
    shared_counts[owners & 1, key_indices] = entry_counts
    return pa.table(
        {"key": keys, "shared_home": shared_counts[0], "shared_away": shared_counts[1]}
    )


def _build_index_entries(
    nodes: np.ndarray, texts: list[bytes], similarity: SimilarityConfig, deleted: bool
) -> pa.RecordBatch:
    """Build one index entry per segment or, if ``deleted`` is set, one per one-deletion neighbour."""
    segments = partition_shingles(texts, similarity)
    segment_indices = (
        segments.segment if deleted else np.arange(len(segments.signatures))
    )
    signatures = (
        segments.signatures[segment_indices] - segments.shingles
        if deleted
        else segments.signatures
    )
    placement = segments.placement[segment_indices]
    columns = {
        "node": nodes[segments.text[placement]],
        "visiting": segments.visiting[placement] == 1,
        "spare": (2 * segments.counts - segments.needed)[placement].astype(np.int32),
        "segment": positions_in_runs(segments.counts)[segment_indices].astype(np.int32),
        "signature": signatures.view(np.int64),
        "empty": segments.sizes[segment_indices] == int(deleted),
    }
    return pa.record_batch(columns)
