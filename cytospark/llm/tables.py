"""Reading corpus tables and handing their texts to vectorised code."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.llm.words import slices
from cytospark.sources.tables import read_table, saved

__all__ = ["by_text_size", "packed", "read_table", "saved", "texts_of", "unpacked"]


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (as a long) and ``text``, so that other columns are neither read nor in the way."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])


def packed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, beside ``doc_id`` (as a long) and ``text``, so that no name can clash."""
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    return docs.select(row, docs["doc_id"].cast("long").alias("doc_id"), docs["text"])


def unpacked(rows: DataFrame, like: DataFrame, text: Column | None = None) -> DataFrame:
    """The rows that ``packed`` made of ``like``, with another ``text`` if given."""
    return rows.select(*(text.alias(c) if c == "text" and text is not None else rows["row"].getField(c).alias(c) for c in like.columns))


def by_text_size(
    work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, handed a few megabytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(column)):
                yield work(batch.slice(lo, hi - lo))

    return run
