"""Benchmark passages inside documents, found by winnowing.

Both sides keep the smallest hash of eight consecutive words in every stretch of six such hashes.
Any 13 shared words contain such a stretch, and both sides then keep the same hash, so joining the
kept hashes finds every shared passage of 13 words. Each document is then compared with the items
that it met: all of an item's 13-word windows are looked up in it, and the words they cover counted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.tables import by_text_size, packed, read_table, saved, texts_of, unpacked
from cytospark.llm.words import ALPHANUMERIC, hash_words, rolling

WINDOW = 13
GRAM = 8


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))


def _spans(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every run of ``n`` words that lies within one text."""
    counts = np.maximum(np.diff(at) - n + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) + np.repeat(at[:-1] - (np.cumsum(counts) - counts), counts)


def _winnowed(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and value of the smallest hash in each stretch, without repeats in a row."""
    grams = rolling(hashes, GRAM)
    count = max(0, len(hashes) - WINDOW + 1)
    least = grams[:count].copy()
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[i : i + count], out=least)
    owner, start = _spans(hashes, at, WINDOW)
    least = least[start]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], least[new]


def _document_marks(short: list[int]):
    """The hashes that documents are joined on; ``short``: word counts of items under 13 words."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, at = hash_words(batch.column("text"), ALPHANUMERIC)
        owner, marks = _winnowed(hashes, at)
        for n in short:
            whose, start = _spans(hashes, at, n)
            owner, marks = np.concatenate((owner, whose)), np.concatenate((marks, rolling(hashes, n)[start]))
        if short:
            order = np.argsort(owner, kind="stable")
            owner, marks = owner[order], marks[order]
        counts = np.bincount(owner, minlength=batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(marks, counts)], ["doc_id", "marks"])

    return by_text_size(work)


def _item_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each item's window length, window hashes and the hashes it is joined on."""
    hashes, at = hash_words(batch.column("text"), ALPHANUMERIC)
    n = np.minimum(np.diff(at), WINDOW)
    windows, marks = [], []
    for i, size in enumerate(n):
        own = hashes[at[i] : at[i + 1]]
        windows.append(np.unique(rolling(own, int(size))) if size else own)
        marks.append(np.unique(_winnowed(own, np.array([0, len(own)]))[1]) if size == WINDOW else windows[-1])
    columns = [_lists(np.concatenate([*x, np.zeros(0, np.uint64)]), np.array([len(y) for y in x], int)) for x in (windows, marks)]
    return pa.RecordBatch.from_arrays(
        [batch.column("item_id"), pa.array(n.astype(np.int32)), *columns], ["item_id", "size", "windows", "marks"]
    )


def _covered(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count each text's words, and those inside a window of the items that came with it."""
    hashes, at = hash_words(batch.column("text"), ALPHANUMERIC)
    n_hit, items = np.zeros(batch.num_rows, np.int64), []
    met = batch.column("met")
    for i in range(batch.num_rows):
        found = set()
        if met[i].is_valid:
            own = hashes[at[i] : at[i + 1]]
            edge = np.zeros(len(own) + 1, np.int64)
            grams: dict[int, np.ndarray] = {}
            for item in met[i].as_py():
                size = item["size"]
                if size > len(own):
                    continue
                if size not in grams:
                    grams[size] = rolling(own, size)
                start = np.flatnonzero(np.isin(grams[size], np.array(item["windows"], np.int64).view(np.uint64)))
                if len(start):
                    edge[start] += 1
                    np.subtract.at(edge, start + size, 1)
                    found.add(item["item_id"])
            n_hit[i] = np.count_nonzero(np.cumsum(edge[:-1]))
        items.append(sorted(found - {None}))
    columns = [batch.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), pa.array(n_hit), pa.array(items, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "items"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document's text is taken from the texts of ``benchmark``.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of 13 consecutive words of an item, or of a whole shorter item), ``items`` (ids of
    these items as sorted strings) and ``contaminated`` (a twentieth of the words or more are
    hit). Words are runs of letters and digits, with ``A`` to ``Z`` as lower case. Null and empty
    texts have no words, in documents and in items; an item without an id counts for ``n_hit``
    only. Ids may repeat or be null. Other columns are not read.
    """
    item = benchmark.select(F.col("item_id").cast("string"), "text")
    items = item.mapInArrow(by_text_size(_item_windows), "item_id string, size int, windows array<long>, marks array<long>")
    items = saved(items.where("size > 0"), "benchmark-windows")
    short = sorted(r["size"] for r in items.where(F.col("size") < WINDOW).select("size").distinct().collect())
    texts = texts_of(docs)
    marks = texts.mapInArrow(_document_marks(short), "doc_id long, marks array<long>")
    marks = marks.select("doc_id", F.explode("marks").alias("mark"))
    # Items are told apart by all their windows, so ids may repeat.
    wanted = items.select("item_id", "size", "windows", F.explode("marks").alias("mark"))
    met = marks.join(wanted, "mark").groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "size", "windows")).alias("met"))
    met = met.withColumnRenamed("doc_id", "met_id")
    both = texts.join(met, F.col("doc_id").eqNullSafe(F.col("met_id")), "left").drop("met_id")
    out = both.mapInArrow(by_text_size(_covered), "doc_id long, n_words long, n_hit long, items array<string>")
    return out.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id has no text that ``benchmark_overlap`` marks, unchanged."""
    bad = benchmark_overlap(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("bad")).distinct()
    return unpacked(packed(docs).join(bad, F.col("doc_id").eqNullSafe(F.col("bad")), "left_anti"), docs)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, its items given by number and digest."""
    out = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return out.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
