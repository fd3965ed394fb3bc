"""Build training batches that minimise padding for a given number of length buckets.

Every sequence is padded to the length of its bucket. The buckets are chosen by dynamic programming over the
histogram of all sequence lengths, and each bucket is split into batches that fill a token budget.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelreach.llm.frames import checkpoint_and_release, with_prefix_sum

# The pre-tokenization pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer cannot handle arbitrarily long words, so its input is chunked, at word boundaries where possible.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?=[ \n]))|.{1,8192}", re.DOTALL)


def token_count(text: Column, vocab_path: str) -> Column:
    """Count the tokens in the full text (0 for null), using a ``.tiktoken`` file that is shipped with the job.

    A token boundary is forced wherever no word ends within 8,192 characters.
    """
    vocab_bytes = Path(vocab_path).read_bytes()

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge_ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_bytes.splitlines())
        }
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=merge_ranks,
            special_tokens={},
        )
        for texts in batches:
            encoded_texts = (
                map(
                    encoding.encode_ordinary, _CHUNK_PATTERN.findall(text.as_py() or "")
                )
                for text in texts
            )
            yield pa.array(
                [sum(map(len, chunks)) for chunks in encoded_texts], pa.int64()
            )

    return count_tokens_udf(make_valid_utf8(text))


def find_optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket lengths that minimise padding for a length histogram.

    ``lengths`` must be ascending. Ties resolve to the solution whose longer buckets start earlier.
    """
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.append(0, np.cumsum(counts))
    # min_cost[b, i]: the minimum token count, including padding, to fit the first i lengths into b buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62)
    min_cost[0, 0] = 0
    split_points = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = (
            min_cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        split_points[1:, end], min_cost[1:, end] = costs.argmin(axis=1), costs.min(
            axis=1
        )

    buckets, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        buckets.append(int(lengths[end - 1]))
        end = split_points[bucket, end]
    return buckets[::-1]


def pack_sequences(
    docs: DataFrame,
    doc_length: Column,
    max_length: int = 4_096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, token_start, n_tokens, padded_length, batch_id, slot`` for each sequence of each document.

    ``doc_length`` is a document's token count. Documents longer than ``max_length`` are split into multiple
    sequences, so no tokens are dropped. A batch holds as many sequences of one ``padded_length`` as fit into
    ``batch_tokens``, in a seeded order; only a bucket's last batch may be partial. Batch ids and slots are zero-based.

    A document without tokens gets one row with 0 tokens and a null bucket, batch and slot. Duplicate rows
    and rows with a null id are packed like any other, and copies of a document are shuffled independently.
    Other columns are ignored. Only the histogram, at most ``max_length`` rows, is collected to the driver.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of max_length"
        )
    doc_sizes = docs.select(
        "doc_id", greatest(doc_length.cast("long"), lit(0)).alias("total")
    )
    doc_sizes = checkpoint_and_release(
        doc_sizes.groupBy("doc_id", "total").count(), "lengths"
    )
    start_offsets = sequence(
        lit(0), greatest(col("total") - 1, lit(0)), lit(max_length)
    )
    sequences = (
        doc_sizes.withColumn("copy", explode(sequence(lit(1), "count")))
        .withColumn("token_start", explode(start_offsets))
        .withColumn(
            "n_tokens", least(col("total") - col("token_start"), lit(max_length))
        )
    )
    histogram = (
        sequences.filter(col("n_tokens") > 0)
        .groupBy("n_tokens")
        .count()
        .toArrow()
        .sort_by("n_tokens")
    )
    lengths = histogram["n_tokens"].to_numpy()
    counts = histogram["count"].to_numpy()

    bucket = when(lit(False), _bucket_struct(0, 0, 0))
    min_length = 1
    first_batch = 0
    for length in find_optimal_buckets(lengths, counts, n_buckets):
        capacity = batch_tokens // length
        bucket = bucket.when(
            col("n_tokens").between(min_length, length),
            _bucket_struct(length, capacity, first_batch),
        )
        first_batch += -(
            -int(counts[(min_length <= lengths) & (lengths <= length)].sum())
            // capacity
        )
        min_length = length + 1

    sort_keys = [xxhash64(lit(seed), "doc_id", "total", "copy", "token_start")]
    indexed = with_prefix_sum(
        sequences.withColumn("bucket", bucket),
        "place",
        lit(1),
        col("bucket.length"),
        sort_keys,
    )
    return indexed.select(
        "doc_id",
        "token_start",
        "n_tokens",
        col("bucket.length").alias("padded_length"),
        expr("bucket.first_batch + place div bucket.capacity").alias("batch_id"),
        (col("place") % col("bucket.capacity")).alias("slot"),
    )


def _bucket_struct(length: int, capacity: int, first_batch: int) -> Column:
    fields = {"length": length, "capacity": capacity, "first_batch": first_batch}
    return struct(
        *[lit(value).cast("long").alias(name) for name, value in fields.items()]
    )
