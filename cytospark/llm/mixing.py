"""Mixing sources into one stream at target weights.

Each source's documents are cut into blocks of equal length. Block ``i`` of a source with weight
``w`` may go out from slot ``floor(i / w)`` on and has to by slot ``ceil((i + 1) / w)``; giving each
slot to the released block with the earliest deadline meets all deadlines (Pfair scheduling).

A period has as many slots as the sources' shares add up to, and each source sends its share of whole
blocks in it. At the end of a period every source has had exactly its part, so the schedule repeats, no
error adds up, and at every slot each source is less than one block away from its share.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.tables import read_table

#: Slots of a period, unless there are very many sources.
PERIOD = 1000
BLOCK_CHARS = 65_536
#: Parts in which documents of one source are numbered, so that a large source fills many tasks.
PARTS = 1024


def whole_shares(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Weights as whole numbers of blocks that add up to ``period``, or to twice the sources if that is more.

    A source with less than a block gets one. Others are rounded down, and the blocks left go to those
    that lost most. Larger periods follow decimal weights more closely.
    """
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be above 0")
    if not weights:
        return {}
    period, total = max(period, 2 * len(weights)), sum(weights.values())
    light = {s: 1 for s, w in weights.items() if w * period < total}
    if light:
        heavy = {s: w for s, w in weights.items() if s not in light}
        return light | whole_shares(heavy, period - len(light))
    parts = {s: w / total * period for s, w in weights.items()}
    shares = {s: int(x) for s, x in parts.items()}
    for s in sorted(parts, key=lambda s: (shares[s] - parts[s], s))[: period - sum(shares.values())]:
        shares[s] += 1
    return shares


def one_period(parts: dict[str, int]) -> list[tuple[str, int, int]]:
    """``(source, block, slot)`` for every slot of a period, by earliest deadline first."""
    period = sum(parts.values())
    waiting = [(0, s, 0) for s in sorted(parts) if parts[s]]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    out = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * period // parts[s]), s, i))
        _, s, i = heapq.heappop(ready)
        out.append((s, i, slot))
        if i + 1 < parts[s]:
            heapq.heappush(waiting, ((i + 1) * period // parts[s], s, i + 1))
    return out


class Schedule:
    """Slots of every source's blocks in an endless stream, for whole shares of a period."""

    def __init__(self, shares: dict[str, int]) -> None:
        if any(n < 1 or n != int(n) for n in shares.values()):
            raise ValueError("shares must be whole numbers from 1 on; whole_shares makes them of weights")
        self.period = sum(shares.values())
        self.slots_of: dict[str, list[int]] = {s: [] for s in shares}
        for source, _, slot in one_period(shares):
            self.slots_of[source].append(slot)

    def slots(self, source: str, blocks: np.ndarray) -> np.ndarray:
        if source not in self.slots_of:
            raise ValueError(f"no share for source {source}")
        first = np.array(self.slots_of[source])
        periods, nth = np.divmod(blocks, len(first))
        return periods * self.period + first[nth]


def _with_blocks(docs: DataFrame, block_chars: int, keep: Sequence[str]) -> DataFrame:
    """Each document's source, block and ``begin``, the characters of the source before it.

    Positions are summed within parts of a source and moved by the total of the parts before.
    """
    source = F.coalesce(docs["source"].cast("string"), F.lit(""))
    keyed = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        source.alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.struct(*([docs[f"`{c}`"] for c in keep] or [F.lit(0).alias("nothing")])).alias("kept"),
    )
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("doc_id", "chars"), F.lit(PARTS)))
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy("source", "part").agg(F.sum("chars").alias("total"))
    before = totals.select("source", "part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "chars").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("within", F.coalesce(F.sum("chars").over(within), F.lit(0))).join(before, ["source", "part"])
    begin = F.col("before") + F.col("within")
    return placed.select("doc_id", "source", "kept", begin.alias("begin"), F.floor(begin / block_chars).alias("block"))


def mixed(
    docs: DataFrame,
    shares: dict[str, int],
    block_chars: int = BLOCK_CHARS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give every document its place in a stream that follows the sources' shares.

    Returns a row for each row of ``docs``: ``doc_id, source, block`` (of ``block_chars`` characters
    within the source), ``slot`` (of the stream) and ``offset`` (characters into the block). Sorting
    by ``slot, offset, doc_id`` gives the stream. A document belongs to the block where it begins.
    Nothing is left out or repeated: when a source has ended, its slots stay free and the others go
    on at their own pace. A null source counts as the source ``""`` and a null text as empty.
    ``shares`` are whole numbers (see ``whole_shares``); sources without one raise an error. Columns named in
    ``keep`` come along, unless their name is one of those above; others are not read.
    """
    schedule = Schedule(shares)
    result = ("doc_id", "source", "block", "slot", "offset")
    keep = [c for c in keep if c not in result]
    blocks = _with_blocks(docs, block_chars, keep)

    @F.arrow_udf("long")
    def slot(source: pa.Array, block: pa.Array) -> pa.Array:
        names, numbers = source.dictionary_encode(), block.to_numpy(zero_copy_only=False)
        of, out = names.indices.to_numpy(), np.zeros(len(numbers), np.int64)
        for i, name in enumerate(names.dictionary.to_pylist()):
            out[of == i] = schedule.slots(name, numbers[of == i])
        return pa.array(out)

    offset = F.col("begin") % block_chars
    return blocks.select("doc_id", "source", "block", slot("source", "block").alias("slot"), offset.alias("offset"), *[F.col("kept")[c].alias(c) for c in keep])


def balanced_weights(docs: DataFrame, power: float = 0.5, period: int = PERIOD) -> dict[str, int]:
    """Whole shares that favour small sources: by each source's characters to the power ``power``."""
    source = F.coalesce(docs["source"].cast("string"), F.lit(""))
    sizes = docs.groupBy(source.alias("source")).agg(F.sum(F.length("text")).alias("chars")).collect()
    return whole_shares({r["source"]: float(max(r["chars"] or 0, 1)) ** power for r in sizes}, period)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a stream that favours small sources."""
    docs = read_table(spark, data_dir, "documents")
    return mixed(docs, balanced_weights(docs))
