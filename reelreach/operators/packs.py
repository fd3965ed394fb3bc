"""Pack integers or narrow rows into compressed binary payloads to reduce per-row shuffle overhead."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

_HEADER_FORMAT = "<qB"
_SECONDS_OF = "_seconds_of_{}"
_MICROS_PER_SECOND = 10**6
# Batch sizes for map-side sorting and packing, and for reduce-side processing. Neither affects results.
_ROWS_PER_SEND, _ROWS_PER_SLICE = 2**19, 2**15


def pack(values: np.ndarray) -> bytes:
    """Compress integers, dropping unused high bytes and grouping the rest into byte planes for better compression."""
    values = np.ascontiguousarray(values, "<i8")
    width = (int(values.view("<u8").max(initial=1)).bit_length() + 7) // 8
    planes = np.concatenate([values.view(np.uint8)[byte::8] for byte in range(width)])
    return struct.pack(_HEADER_FORMAT, len(values), width) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(data: bytes) -> np.ndarray:
    """Decompress integers encoded by `pack`."""
    count, width = struct.unpack_from(_HEADER_FORMAT, data)
    planes = np.frombuffer(
        pa.decompress(data[struct.calcsize(_HEADER_FORMAT) :], count * width, "zstd"),
        np.uint8,
    )
    values = np.zeros(count, "<i8")
    for byte, plane in enumerate(planes.reshape(width, count)):
        values.view(np.uint8)[byte::8] = plane
    return values


def group_indices_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct block ID with the indices at which it occurs, in ascending order."""
    counts = np.bincount(block_ids)
    order = np.argsort(block_ids.astype(np.min_scalar_type(len(counts))), kind="stable")
    ends = np.cumsum(counts)
    for block in np.flatnonzero(counts):
        yield int(block), order[ends[block] - counts[block] : ends[block]]


def shuffle_packed(
    rows: DataFrame,
    task: Column,
    num_partitions: int,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType,
    combine: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Shuffle rows as compressed payloads to the partition given by ``task``, then apply ``func`` in chunks.

    Within a partition, rows with the same first-column value are contiguous in a single chunk. ``combine`` is an
    optional map-side combiner applied to each bounded batch before the shuffle; it must keep the ``_task`` column.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            table = combine(chunk).combine_chunks() if combine else chunk
            order, encoded = pc.sort_indices(
                table.column(0)
            ).to_numpy(), _split_timestamps(table.drop_columns("_task"))
            indices_by_partition = dict(
                group_indices_by_block(table["_task"].to_numpy()[order])
            )
            payloads = [
                _pack_rows(encoded.take(order[indices]))
                for indices in indices_by_partition.values()
            ]
            yield pa.record_batch(
                {
                    "task": pa.array(list(indices_by_partition), pa.int32()),
                    "pack": payloads,
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        readers = [
            pa.BufferReader(payload.as_buffer())
            for batch in batches
            for payload in batch["pack"]
        ]
        if readers:
            table = pa.concat_tables(
                pq.ParquetFile(data).read(use_threads=False) for data in readers
            ).combine_chunks()
            for result in chain.from_iterable(
                map(func, map(_restore_timestamps, _iter_slices(table)))
            ):
                yield from result.select(schema.names).to_batches()

    packed = rows.withColumn("_task", task.cast("int")).mapInArrow(
        serialize_batches, "task int, pack binary"
    )
    return packed.repartitionById(num_partitions, "task").mapInArrow(
        process_partition, schema.toNullable()
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_PER_SEND:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _timestamp_columns(table: pa.Table) -> list[tuple[int, pa.Field]]:
    return [
        (index, field)
        for index, field in enumerate(table.schema)
        if index and pa.types.is_timestamp(field.type)
    ]


def _split_timestamps(table: pa.Table) -> pa.Table:
    """Split timestamps into whole seconds and a microsecond remainder, skipping the table's first column.

    Whole-second timestamps compress poorly when stored as microseconds.
    """
    for index, field in _timestamp_columns(table):
        micros = table.column(index).cast("int64")
        seconds = pc.divide(micros, _MICROS_PER_SECOND)
        remainder = pc.subtract(micros, pc.multiply(seconds, _MICROS_PER_SECOND)).cast(
            field.type
        )
        table = table.set_column(index, field, remainder).append_column(
            _SECONDS_OF.format(field.name), seconds
        )
    return table


def _restore_timestamps(table: pa.Table) -> pa.Table:
    for index, field in _timestamp_columns(table):
        seconds_col = _SECONDS_OF.format(field.name)
        micros = pc.add(
            pc.multiply(table[seconds_col], _MICROS_PER_SECOND),
            table.column(index).cast("int64"),
        )
        table = table.set_column(index, field, micros.cast(field.type)).drop_columns(
            seconds_col
        )
    return table


def _pack_rows(table: pa.Table) -> bytes:
    """Serialize a table that is sorted by its first column to Parquet.

    Integers and timestamps use delta encoding in the first column and byte stream split encoding elsewhere.
    """
    encodings, dict_cols = {}, []
    for index, field in enumerate(table.schema):
        is_list = pa.types.is_list(field.type)
        name, dtype = (
            (f"{field.name}.list.element", field.type.value_type)
            if is_list
            else (field.name, field.type)
        )
        if pa.types.is_integer(dtype) or pa.types.is_timestamp(dtype):
            encodings[name] = "BYTE_STREAM_SPLIT" if index else "DELTA_BINARY_PACKED"
        else:
            dict_cols.append(name)
    sink = pa.BufferOutputStream()
    options = {"write_statistics": False, "store_schema": False}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=dict_cols,
        column_encoding=encodings,
        **options,
    )
    return sink.getvalue().to_pybytes()


def _iter_slices(table: pa.Table) -> Iterator[pa.Table]:
    order = pc.sort_indices(table.column(0))
    run_ends = pc.run_end_encode(
        table.column(0).take(order).combine_chunks()
    ).run_ends.to_numpy()
    boundaries = run_ends[np.diff(run_ends // _ROWS_PER_SLICE, append=-1) != 0]
    for start, stop in pairwise([0, *boundaries]):
        yield table.take(order[start:stop])
