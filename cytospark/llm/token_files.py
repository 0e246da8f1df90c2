"""Documents and their token counts in flat token files without an index.

Such a file holds 16-bit token ids end to end, with an end id after each document. Tokenised corpora
are trained on in this form, and often nothing else is left to tell how long their documents are.
Spark's line reader splits a file of any size over many tasks. What it takes for lines are runs of
bytes up to the next byte 10, so a block of them starts right after such a byte. Whether that is
within a token shows only when the sizes of the blocks before are added up; each block is searched
for the end id both ways. A document may run over any number of blocks: a running maximum over the
blocks of a file gives the last end before each of them. These running values take one small row for
each block, so a file of any size fits; the ends themselves stay with their blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.llm.tables import saved

BLOCK_TOKENS = 1 << 20


#: The line reader leaves these bytes out at the start of a file.
MARK = b"\xef\xbb\xbf"


_BLOCK = pa.schema(
    [("path", pa.string()), ("file_size", pa.int64()), ("split", pa.int64()), ("nth_block", pa.int64()), ("first", pa.bool_())]
    + [("n_bytes", pa.int64()), ("even", pa.list_(pa.int64())), ("odd", pa.list_(pa.int64()))]
)


def _find_ends(end_id: int, block_tokens: int):
    """Tokens that are the end id, a row for each block of lines.

    ``even`` counts from the block's first byte. ``odd`` is for a block that starts within a token
    and counts from that token; at the start of a file it is for one that had ``MARK`` there.
    """

    def places(data: bytes) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(data, "<u2", len(data) // 2) == end_id)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth, last = 0, None
        for batch in batches:
            lines = batch.column("line").to_pylist()
            at = batch.column("split").to_numpy()
            paths = batch.column("path").dictionary_encode()
            file = paths.indices.to_numpy()
            ends = np.cumsum([len(x) + 1 for x in lines])
            block = (ends - 1) // (2 * block_tokens)
            cuts = np.flatnonzero((np.diff(at) != 0) | (np.diff(file) != 0) | (np.diff(block) != 0)) + 1
            rows = []
            for lo, hi in zip([0, *cuts], [*cuts, len(lines)], strict=True) if lines else ():
                path, size = paths.dictionary[int(file[lo])].as_py(), batch.column("file_size")[int(lo)].as_py()
                if size % 2:
                    raise ValueError(f"{path} has half a token at its end")
                split = int(at[lo])
                first, last = split == 0 and last != (path, split), (path, split)
                data = b"\n".join(lines[lo:hi]) + b"\n"
                rows.append((path, size, split, nth, first, len(data), places(data), places((MARK if first else b"\n") + data)))
                nth += 1
            columns = zip(*rows, strict=True) if rows else [()] * len(_BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _BLOCK.types, strict=True)], schema=_BLOCK)

    return work


def documents_in_token_files(spark: SparkSession, path: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every document of the flat token files under ``path``.

    Returns ``path`` of the file as a URI, ``nth`` (the document's number in it, from 0), ``start`` (its
    first token) and ``n_tokens`` without the end id. Two end ids in a row have an empty document
    between them. Tokens after the last end id are a document too; an empty file has none. Files may
    have any size: large ones are read by many tasks. One with half a token fails.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    )
    types = "path string, file_size long, split long, nth_block long, first boolean, n_bytes long, even array<long>, odd array<long>"
    blocks = saved(lines.mapInArrow(_find_ends(end_id, block_tokens), types), "token-blocks")
    found = blocks.join(_running(blocks), ["path", "split", "nth_block"])
    ends = F.transform(F.when(F.col("from_odd"), F.col("odd")).otherwise(F.col("even")), lambda i: i + F.col("tokens_before"))
    found = found.select("path", "documents_before", "open_since", F.concat(ends, "unended").alias("ends"))
    start = F.concat(F.array("open_since"), F.transform("ends", lambda end: end + 1))
    pairs = F.zip_with("ends", F.slice(start, F.lit(1), F.size("ends")), lambda end, start: F.struct(start.alias("start"), (end - start).alias("n_tokens")))
    found = found.select("path", "documents_before", F.posexplode(pairs).alias("i", "document"))
    return found.select("path", (F.col("documents_before") + F.col("i")).alias("nth"), "document.start", "document.n_tokens")


def _running(blocks: DataFrame) -> DataFrame:
    """What each block must know of those before it in its file.

    ``from_odd`` tells how to read it and ``tokens_before`` where it begins. ``documents_before`` have
    ended by then, and one is ``open_since`` that token. ``unended`` holds the end of the file if a
    document ends there without an end id.
    """
    counted = [F.size(c).alias(f"n_{c}") for c in ("even", "odd")] + [F.array_max(c).alias(f"last_{c}") for c in ("even", "odd")]
    small = blocks.select("path", "file_size", "split", "nth_block", "first", "n_bytes", *counted)
    order = Window.partitionBy("path").orderBy("split", "nth_block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Fewer bytes than the file has: it started with the mark.
    marked = F.sum("n_bytes").over(Window.partitionBy("path")) < F.col("file_size")
    begin = F.coalesce(F.sum("n_bytes").over(before), F.lit(0)) + F.when(marked & ~F.col("first"), len(MARK)).otherwise(0)
    small = small.select("*", marked.alias("marked"), begin.alias("begin"), F.lead("split").over(order).isNull().alias("is_last"))
    small = small.withColumn("from_odd", (F.col("begin") % 2 == 1) | (F.col("first") & F.col("marked")))
    small = small.withColumn("tokens_before", F.shiftright("begin", 1))
    n_ends, last_end = (F.when(F.col("from_odd"), F.col(f"{c}_odd")).otherwise(F.col(f"{c}_even")) for c in ("n", "last"))
    small = small.withColumns({"n_ends": n_ends, "last_end": last_end + F.col("tokens_before")})
    open_since = F.coalesce(F.max("last_end").over(before) + 1, F.lit(0))
    file_end = F.shiftright("file_size", 1)
    unended = F.col("is_last") & (file_end > F.coalesce(F.col("last_end") + 1, open_since))
    return small.select(
        "path",
        "split",
        "nth_block",
        "from_odd",
        "tokens_before",
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("documents_before"),
        open_since.alias("open_since"),
        F.when(unended, F.array(file_end)).otherwise(F.array().cast("array<long>")).alias("unended"),
    )
