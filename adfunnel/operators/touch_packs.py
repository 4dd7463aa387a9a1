"""Packs projected touches for the shuffle, combining many touches with the same target task into one row.

Shuffle time and memory scale with row count, and a single touch is mostly its label plus per-row overhead. A pack
stores each label once and its numeric fields as one NumPy array, so Spark never processes the individual touches.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Maximum touches per pack. Arrow batches are limited by row count, so this also bounds the size of a batch of packs.
PACK_ROWS = 128
# Number of touches a scan task buffers before packing them, regardless of its input split size.
MAX_BUFFERED_ROWS = 250_000

_PACK_SCHEMA = "task int, labels array<binary>, label_rows array<int>, client_ids binary, numbers binary"
# `id_bytes` is the byte length of the touch's slice of `client_ids`, or -1 for a null client ID.
_NUMBERS_DTYPE = np.dtype(
    [("id_bytes", "<i4"), ("code", "<i4"), ("mask", "<i8"), ("leads", "<i8")]
)

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split `data` into a binary array with one element per pair of consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _merged(touches: pa.RecordBatch, flag_bits: int) -> pa.RecordBatch:
    """Merge each touch without leads into the preceding one if all other fields match, OR-ing their flags.

    This relies on a visit's touches being consecutive, and on those in the same vertical sharing a label.
    """
    code = touches["code"].to_numpy()
    mask = touches["mask"].to_numpy()
    is_duplicate = (np.diff(code >> flag_bits, prepend=-1) == 0) & (
        touches["leads"].to_numpy() == 0
    )
    is_duplicate[1:] &= mask[1:] == mask[:-1]
    for column in touches["label"], touches["client_id"]:
        is_duplicate[1:] &= (
            pc.equal(column[1:], column[:-1])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
    run_starts = np.flatnonzero(~is_duplicate)
    merged_codes = pa.array(np.bitwise_or.reduceat(code, run_starts))
    return (
        touches.drop_columns("code")
        .take(run_starts)
        .append_column("code", merged_codes)
    )


def _pack_touches(touches: pa.Table) -> pa.RecordBatch:
    labels = touches["label"].cast(pa.binary()).dictionary_encode().combine_chunks()
    task_ids = touches["task"].to_numpy()
    label_ids = labels.indices.to_numpy()
    sort_order = np.argsort(
        task_ids.astype(np.int64) * len(labels.dictionary) + label_ids
    )
    task_ids = task_ids[sort_order]
    label_ids = label_ids[sort_order]
    client_ids = (
        touches["client_id"].cast(pa.binary()).combine_chunks().take(sort_order)
    )
    numeric_fields = np.empty(len(sort_order), _NUMBERS_DTYPE)
    numeric_fields["id_bytes"] = pc.binary_length(client_ids).fill_null(-1).to_numpy()
    for name in _NUMBERS_DTYPE.names[1:]:
        numeric_fields[name] = touches[name].to_numpy()[sort_order]

    is_pack_boundary = np.diff(task_ids, prepend=-1, append=-1) != 0
    is_pack_boundary[::PACK_ROWS] = True
    pack_offsets = np.flatnonzero(is_pack_boundary)
    run_offsets = np.flatnonzero(
        is_pack_boundary | (np.diff(label_ids, prepend=-1, append=-1) != 0)
    )
    label_offsets = np.searchsorted(run_offsets, pack_offsets)
    binary_type = touches["label"].type
    return pa.record_batch(
        {
            "task": task_ids[pack_offsets[:-1]],
            "labels": pa.ListArray.from_arrays(
                label_offsets,
                labels.dictionary.take(label_ids[run_offsets[:-1]]).cast(binary_type),
            ),
            "label_rows": pa.ListArray.from_arrays(
                label_offsets, np.diff(run_offsets).astype(np.int32)
            ),
            "client_ids": pc.binary_join(
                pa.ListArray.from_arrays(pack_offsets, client_ids.fill_null(b"")), b""
            ).cast(binary_type),
            "numbers": _split_bytes(
                numeric_fields.tobytes(), pack_offsets * _NUMBERS_DTYPE.itemsize
            ).cast(binary_type),
        }
    )


def unpacked(packs: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack a batch of packs into one row per touch, with `label` dictionary-encoded."""
    labels = packs["labels"].flatten().dictionary_encode()
    run_lengths = packs["label_rows"].flatten().to_numpy()
    numeric_fields = np.frombuffer(
        b"".join(packs["numbers"].to_pylist()), _NUMBERS_DTYPE
    )
    id_end_offsets = np.cumsum(
        np.maximum(numeric_fields["id_bytes"], 0), dtype=np.int64
    )
    client_ids = _split_bytes(
        b"".join(packs["client_ids"].to_pylist()), np.insert(id_end_offsets, 0, 0)
    )
    text_columns = {
        "label": labels.take(np.repeat(np.arange(len(labels)), run_lengths)),
        "client_id": pc.if_else(numeric_fields["id_bytes"] < 0, None, client_ids).view(
            pa.string()
        ),
    }
    return pa.record_batch(
        text_columns | {name: numeric_fields[name] for name in _NUMBERS_DTYPE.names[1:]}
    )


def pack_and_repartition(
    touches: DataFrame,
    tasks: int,
    flag_bits: int = 0,
    gathered_rows: int = MAX_BUFFERED_ROWS,
) -> DataFrame:
    """Pack the `label`, `client_id`, `code`, `mask` and `leads` columns and repartition with `task` as the partition ID.

    The lowest `flag_bits` bits of `code` are flags. Adjacent touches that count as one are merged, combining their flags.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(_merged(batch, flag_bits))
            row_count += len(buffer[-1])
            if row_count >= gathered_rows:
                yield _pack_touches(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield _pack_touches(pa.Table.from_batches(buffer))

    return touches.mapInArrow(pack_partition, _PACK_SCHEMA).repartitionById(
        tasks, "task"
    )
