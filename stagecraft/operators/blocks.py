"""Neighbours in a group's order without sorting a whole group in one task.

The order of a group is cut into blocks, such as days. Rows find their
neighbours within their block, and the last row of a block finds the first row
of the next one, for which only one row a block is ordered per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, by: list[str], order: str, block: Column, name: str = "next") -> DataFrame:
    """``rows`` with ``name``: the columns of the next row of the group, null for its last row.

    ``by`` names the group and must not be null; ``block`` must grow with ``order``.
    """
    cut = rows.withColumn("__block", block)
    row = F.struct(*rows.columns)
    within = Window.partitionBy(*by, "__block").orderBy(order)
    firsts = cut.groupBy(*by, "__block").agg(F.min_by(row, order).alias("__first"))
    after = firsts.select(*by, "__block", F.lead("__first").over(
        Window.partitionBy(*by).orderBy("__block")).alias("__after"))
    return (cut.withColumn(name, F.lead(row).over(within)).join(after, [*by, "__block"])
            .withColumn(name, F.coalesce(name, "__after")).select(*rows.columns, name))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of a partition sorted by ``key``, in tables that never cut a group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
