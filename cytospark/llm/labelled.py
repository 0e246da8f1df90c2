"""What the text classifiers share: drawing labelled texts, and scoring a whole table."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytospark.llm.tables import by_text_size, texts_of
from cytospark.llm.words import slices


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def trained(
    train: Callable[[pa.Array, np.ndarray], Any], docs: DataFrame, labels: DataFrame, label: str, most: int
) -> Any:
    """The model that ``train`` makes of texts and their labels (0 or 1).

    Up to ``most`` texts of each class are drawn by a hash of the id. A fifth of all ids is held out
    for measuring: those with ``crc32(id) % 5 = 0``. As the sample is bounded, one task trains on
    it, and the driver only gets the model.
    """
    known = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels[label].alias("label"))
    known = known.where((F.crc32(F.col("doc_id").cast("string")) % 5 != 0) & F.col("label").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("label").cast("long").alias("label"))
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    sample = texts_of(docs).join(drawn[0].union(drawn[1]), "doc_id").select("doc_id", "text", "label")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int64())])
        rows = pa.Table.from_batches([b.cast(schema) for b in batches], schema).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = train(rows["text"].combine_chunks(), rows["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    row = sample.repartition(1).mapInArrow(work, "model binary").first()
    # Spark starts no task for a sample that is known to be empty.
    return pickle.loads(row["model"]) if row else train(pa.array([], pa.string()), np.zeros(0, np.int64))


def score_texts(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row, with ``score`` run on Arrow columns of texts."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(batch.column("text")))], ["doc_id", "score"])

    out = texts_of(docs).mapInArrow(by_text_size(work), "doc_id long, score double")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_column(score: Callable[[pa.Array], np.ndarray]) -> Callable[[str], Column]:
    """``score`` as a function of a text column, to filter rows without parting with their other columns."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [score(texts.slice(lo, hi - lo)) for lo, hi in slices(texts)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return scored
