"""From raw documents to a training stream: toxic texts and copies go, benchmark passages too,
personal data is masked, and sources are mixed at target weights.

Each stage works on the table that the one before it has written, so a lost executor or a failed
stage doesn't repeat earlier ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.decontamination import without_contaminated
from cytospark.llm.mixing import balanced_weights, mixed
from cytospark.llm.near_duplicates import without_near_duplicates
from cytospark.llm.private_data import masked
from cytospark.llm.tables import read_table, saved
from cytospark.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that a model trained on the ``labels`` table finds toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with a similarity of 0.8 on five-word shingles."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is text of the ``benchmark`` table."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    out = masked(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of a stream that favours small sources, with their places in it."""
    out = mixed(docs, balanced_weights(docs), keep=docs.columns)
    return out.repartitionByRange("slot", "offset").sortWithinPartitions("slot", "offset", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("private_data", mask_private_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
