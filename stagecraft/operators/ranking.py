"""Global positions (1, 2, 3, ...) in a total order without a single-partition window.

A range-partitioned sort puts each slice of the order in its own partition. The
sorted rows are written once with their partition and place in it, so that
every later use sees the same slices; a row's position is its place plus the
sizes of the partitions before it, of which there is one row a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.sources.tables import stored


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row in ``order``."""
    place = F.monotonically_increasing_id()  # the partition above 33 bits for the place in it
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", place), "positions")
    part = F.shiftright("__at", 33)
    sizes = rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))
    return (rows.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn(name, F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("__at", "__part", "__before"))
