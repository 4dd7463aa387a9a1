"""Aggregates each partition's touches into profiles: the groups a client reached at each step, with a client count.

Clients are counted per cell and per campaign. A hash aggregate would need two entries with long string keys for
nearly every touch. This module dictionary-encodes the strings once and reuses one integer sort for both levels.

The cost of transferring a row to Python grows with its column count and exceeds the cost of the aggregation, so a
touch's cell and campaign are encoded as one `label`, and its flags as one integer.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from adfunnel.operators.funnel import CELL_KEYS
from adfunnel.operators.touch_packs import pack_and_repartition, unpacked

LABEL_COLUMNS = (*CELL_KEYS, "campaign")
# Bytes that never occur in UTF-8.
_SEPARATOR, _NULL = b"\xff", b"\xfe"

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _encode_labels_and_flags(touches: DataFrame, flags: Sequence[str]) -> DataFrame:
    parts = [coalesce(col(name).cast("binary"), lit(_NULL)) for name in LABEL_COLUMNS]
    delimited_parts = [token for part in parts for token in (lit(_SEPARATOR), part)][1:]
    flag_bits = expr(
        " | ".join(
            f"if({flag}, {1 << bit_index}, 0)" for bit_index, flag in enumerate(flags)
        )
    )
    return touches.withColumns(
        {"label": concat(*delimited_parts), "flags": flag_bits}
    ).drop(*LABEL_COLUMNS, *flags)


def _factorize_labels(
    labels: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
    """Return each row's label ID and, per label ID, the first ID in the same cell and the decoded column values.

    Labels in the same cell have consecutive IDs.
    """
    encoded = labels.dictionary_encode().combine_chunks()
    order = pc.sort_indices(encoded.dictionary)
    split_labels = pc.split_pattern(
        encoded.dictionary.take(order).cast(pa.binary()),
        _SEPARATOR,
        max_splits=len(CELL_KEYS),
    )
    parts = [
        pc.list_element(split_labels, index) for index in range(len(LABEL_COLUMNS))
    ]
    cells = pc.binary_join_element_wise(*parts[:-1], _SEPARATOR)
    decoded_parts = [
        pc.if_else(pc.equal(part, _NULL), None, part).view(pa.string())
        for part in parts
    ]
    label_ids = np.argsort(order.to_numpy())[encoded.indices.to_numpy()]
    return (
        label_ids,
        pc.index_in(cells, cells).to_numpy(),
        dict(zip(LABEL_COLUMNS, decoded_parts)),
    )


def count_profiles(
    touches: DataFrame,
    steps: Sequence[str],
    level_masks: Mapping[bool, Sequence[int]],
    partition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count `rows` per `block`, cell, campaign and bitmasks of `steps`, keeping one representative `client_id`.

    Each touch must have `leads` and a flag per step. `partition_fn` receives the encoded rows. In its output, each touch
    must have its `mask` within the block, and each client's touches must share a partition unless the client is flagged
    `is_divided`; such clients are never grouped with others. `level_masks` holds each block's bits that are counted by
    campaign (True) and by cell (False). Touches with `leads` are also counted by their own mask, with a null client.

    If `num_partitions` is set, `partition_fn` only assigns each touch's target partition as `task`, and the touches are
    packed before the shuffle.
    """
    flags = [*steps, "is_divided"]

    def aggregate_table(table: pa.Table) -> Iterator[pa.RecordBatch]:
        clients = table["client_id"].dictionary_encode("encode").combine_chunks()
        label, label_to_cell, label_values = _factorize_labels(table["label"])
        client, code = clients.indices.to_numpy(), table["code"].to_numpy()
        client_block = client.astype(np.int64) * ((code.max() >> len(flags)) + 1) + (
            code >> len(flags)
        )
        order = np.argsort(client_block * len(label_to_cell) + label)
        client, client_block, label, code = (
            client[order],
            client_block[order],
            label[order],
            code[order],
        )
        mask = table["mask"].to_numpy()[order]
        leads = table["leads"].to_numpy()[order]
        block = code >> len(flags)
        divided_client = np.where(code >> len(steps) & 1, client, -1)
        for by_campaign, block_masks in level_masks.items():
            masks, group = mask & np.array(block_masks)[block], (
                label if by_campaign else label_to_cell[label]
            )
            run_starts = np.flatnonzero(
                np.diff(client_block * len(label_to_cell) + group, prepend=-1)
            )
            nonzero_runs = np.flatnonzero(np.bitwise_or.reduceat(masks, run_starts))
            step_masks = {
                step: np.bitwise_or.reduceat(
                    masks * (code >> bit_index & 1), run_starts
                )[nonzero_runs]
                for bit_index, step in enumerate(steps)
            }
            lead_indices = np.flatnonzero((masks != 0) & (leads != 0))
            rollup_columns = [] if by_campaign else ["campaign"]
            for indices, values, null_columns in (
                (run_starts[nonzero_runs], step_masks, rollup_columns),
                (
                    lead_indices,
                    dict.fromkeys(steps, masks[lead_indices])
                    | {"leads": leads[lead_indices]},
                    [*rollup_columns, "client_id"],
                ),
            ):
                keys = {
                    "block": block[indices],
                    "group": group[indices],
                    "apart": divided_client[indices],
                    **values,
                }
                grouped = pa.table(keys | {"client": client[indices]}).group_by(
                    list(keys), use_threads=False
                )
                aggregated = grouped.aggregate([("client", "min"), ([], "count_all")])
                dimensions = {
                    name: column.take(aggregated["group"])
                    for name, column in label_values.items()
                }
                dimensions["client_id"] = clients.dictionary.take(
                    aggregated["client_min"]
                )
                dimensions |= dict.fromkeys(
                    null_columns, pa.nulls(len(aggregated), pa.string())
                )
                metrics = {name: aggregated[name] for name in values}
                metrics.setdefault("leads", np.zeros(len(aggregated), np.int64))
                profiles = {
                    "block": aggregated["block"],
                    **dimensions,
                    **metrics,
                    "rows": aggregated["count_all"],
                }
                yield from pa.table(profiles).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            # Divided clients can be aggregated without their other touches, so flush them early to limit task memory.
            is_divided = batch["code"].to_numpy() >> len(steps) & 1 == 1
            if is_divided.sum() > len(batch) / 4:
                yield from aggregate_table(pa.table(batch.filter(is_divided)))
                batch = batch.filter(~is_divided)
            if len(batch):
                buffered_batches.append(batch)
        if buffered_batches:
            yield from aggregate_table(pa.Table.from_batches(buffered_batches))

    dimension_fields = ", ".join(
        f"{name} string" for name in (*LABEL_COLUMNS, "client_id")
    )
    metric_fields = ", ".join(f"{name} bigint" for name in (*steps, "leads", "rows"))
    schema = f"block int, {dimension_fields}, {metric_fields}"
    partitioned = partition_fn(_encode_labels_and_flags(touches, flags))
    projection = [
        "label",
        "client_id",
        f"shiftleft(block, {len(flags)}) | flags AS code",
        "mask",
        "leads",
    ]
    if num_partitions is None:
        return partitioned.selectExpr(*projection).mapInArrow(
            aggregate_partition, schema
        )
    packed = pack_and_repartition(
        partitioned.selectExpr(*projection, "task"), num_partitions, len(flags)
    )
    return packed.mapInArrow(
        lambda batches: aggregate_partition(map(unpacked, batches)), schema
    )
