"""Stores many rows in one binary value, a `pack`: a serialized Arrow record batch.

State store overhead is per entry, since each is looked up, written, scanned and deleted individually. Rows that are
buffered and evicted together are far cheaper to store as one entry.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes a task buffers before packing. This bounds its memory use regardless of input size.
CHUNK_BYTES = 32 << 20

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash `keys` to a bucket id in `[0, num_buckets)`. Rows with equal keys share a bucket."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def pack_schema(df: DataFrame) -> pa.Schema:
    """Return the nullable Arrow schema used to pack and unpack the rows of `df`."""
    return to_arrow_schema(df.schema.toNullable())


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of about `chunk_bytes` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack(
    table: pa.Table,
    keys: Sequence[str],
    schema: pa.Schema,
    greatest: Sequence[str] = (),
) -> pa.RecordBatch:
    """Group by the integer `keys` and serialize each group's `schema` columns into a `pack`.

    Each output row also has the group's keys and the maximum of each column in `greatest`.
    """
    key_columns = [table[name].to_numpy() for name in keys]
    order = np.lexsort(key_columns[::-1])
    key_changed = np.any(
        [np.diff(column[order]) != 0 for column in key_columns], axis=0
    )
    starts = np.flatnonzero(np.r_[True, key_changed])
    (sorted_batch,) = (
        table.select(schema.names)
        .cast(schema)
        .combine_chunks()
        .take(order)
        .to_batches()
    )
    packs = [
        sorted_batch[start:end].serialize().to_pybytes()
        for start, end in zip(starts, [*starts[1:], len(table)])
    ]
    group_columns = {
        name: column[order[starts]] for name, column in zip(keys, key_columns)
    }
    group_columns |= {
        name: np.maximum.reduceat(table[name].to_numpy()[order], starts)
        for name in greatest
    }
    return pa.record_batch(group_columns | {"pack": pa.array(packs, pa.binary())})


def unpack(packs: pa.Array | pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Deserialize `packs` into one table, adding the index of each row's source pack as `origin`."""
    batches = [
        pa.ipc.read_record_batch(pa.py_buffer(value), schema)
        for value in packs.to_pylist()
    ]
    pack_indices = np.repeat(np.arange(len(batches)), [len(batch) for batch in batches])
    return (
        pa.Table.from_batches(batches, schema)
        .combine_chunks()
        .append_column("origin", pa.array(pack_indices))
    )
