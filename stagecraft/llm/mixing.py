"""Mixing sources to target weights with a Pfair schedule.

The text of every source is cut into blocks of equal size. A source of weight
``w`` may use its block ``i`` from slot ``floor(i / w)`` on and must have used
it by slot ``ceil((i + 1) / w)``; in every slot the released block with the
earliest deadline goes next. At any slot each source is then less than one
block away from its target share.

Weights are fractions of a frame of slots, after which the schedule repeats.
So only one frame is scheduled, and every document finds its own slot from its
position within its source. A source that has run out leaves its slots empty;
the others keep their proportions. No document is dropped or repeated.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.columns import col, others

FRAME = 1 << 12
BUCKETS = 1 << 10


def quotas(weights: dict[str, float], slots: int) -> dict[str, int]:
    """Slots per source: its share of ``slots``, at least one, adding up to ``slots``."""
    total = sum(weights.values())
    exact = {k: max(1.0, w / total * slots) for k, w in weights.items()}
    scale = (slots - len(exact)) / max(sum(exact.values()) - len(exact), 1e-9)
    exact = {k: 1 + (x - 1) * scale for k, x in exact.items()}
    out = {k: int(x) for k, x in exact.items()}
    by_rest = sorted(exact, key=lambda k: (out[k] - exact[k], k))
    for i in range(slots - sum(out.values())):
        out[by_rest[i % len(by_rest)]] += 1
    return out


def frame(quota: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one frame, earliest deadline first."""
    slots = sum(quota.values())
    waiting = [(0, k, 0) for k in sorted(quota)]  # (release, source, block)
    ready: list[tuple[int, str, int]] = []  # (deadline, source, block)
    placed: dict[str, list[int]] = {k: [] for k in quota}
    heapq.heapify(waiting)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, k, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * slots // quota[k]), k, i))
        _, k, i = heapq.heappop(ready)
        placed[k].append(slot)
        if i + 1 < quota[k]:
            heapq.heappush(waiting, ((i + 1) * slots // quota[k], k, i + 1))
    return placed


def flattened_weights(sizes: dict[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Weights that grow more slowly than the sources' sizes, so small sources count more."""
    return {k: max(n, 1) ** exponent for k, n in sizes.items()}


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, block: int = 1 << 18,
        id: str = "doc_id", source: str = "source", size: Column | None = None) -> DataFrame:
    """``docs`` with ``slot`` and ``source_offset``; ordering by both gives the mix.

    ``weights`` maps sources to relative weights; without it they are the
    ``flattened_weights`` of the sources' sizes, and a source it leaves out
    has the smallest weight given. Documents without a source form one of
    their own. ``size`` is the room a document takes, by default the bytes of
    its ``text``, and ``block`` that of a block in the same unit. A document
    lies in the block in which it starts, so one longer than a block delays
    its source by its own length. Documents of one source follow each other in
    an order that depends on their id alone; null counts as no room.
    """
    key = F.coalesce(F.concat(F.lit("="), col(source).cast("string")), F.lit(""))
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("long")
    order = F.xxhash64(col(id))
    # The documents' own columns stay in one, apart from those made here.
    rows = docs.select(F.struct(*others(docs, "slot", "source_offset")).alias("doc"), col(id).alias("id"),
                       key.alias("s"), F.pmod(order, F.lit(BUCKETS)).alias("b"), order.alias("order"), size.alias("size"))
    # A source is cut into buckets, so that none is numbered by a single task.
    buckets = (docs.select(key.alias("s"), F.pmod(order, F.lit(BUCKETS)).alias("b"), size.alias("n"))
               .groupBy("s", "b").agg(F.sum("n").alias("n")))
    before = buckets.select("s", "b", F.coalesce(F.sum("n").over(
        Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    sizes = {r["s"]: r["n"] for r in buckets.groupBy("s").agg(F.sum("n").alias("n")).collect()}
    if weights is None:
        chosen = flattened_weights(sizes)
    else:
        named = {"" if k is None else f"={k}": w for k, w in weights.items()}
        chosen = {k: named.get(k, min(named.values())) for k in sizes}
    slots = max(FRAME, 4 * len(chosen))
    placed = frame(quotas(chosen, slots)) if chosen else {}
    plan = docs.sparkSession.createDataFrame(list(placed.items()), "s string, slots array<int>")

    here = Window.partitionBy("s", "b").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (rows.withColumn("inside", F.coalesce(F.sum("size").over(here), F.lit(0)))
                .join(before, ["s", "b"]).join(F.broadcast(plan), "s"))  # one row a source
    offset = F.col("before") + F.col("inside")
    at, quota = F.floor(offset / block), F.size("slots")
    slot = F.floor(at / quota) * slots + F.element_at("slots", (at % quota + 1).cast("int"))
    return numbered.select("doc.*", slot.alias("slot"), offset.alias("source_offset"))
