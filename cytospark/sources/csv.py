"""Delimited text in and out, as the instrument exports and the jobs hand over.

Readers apply a fixed schema by position and never infer anything: the header
line is skipped unread, quotes are ordinary characters, an empty field is
null, and a non-empty field that is not a number of its column's type fails
the whole read instead of dropping the row. Writers produce raw, headerless
lines with no quoting and numbers that read back to the same double; they
write new folders and replace an existing one only when asked to.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytospark.functions.gate import valid_scatter_filter
from cytospark.schemas import (
    EXPERIMENT_SCHEMA,
    MEASUREMENT_SCHEMA,
    POINT_SCHEMA,
    BOUNDS,
)

# Spellings of the special doubles, as Java prints them.
_DOUBLE_OPTIONS = {
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

_READ_OPTIONS = {
    "sep": ",",
    # An empty quote character switches quote handling off.
    "quote": "",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    **_DOUBLE_OPTIONS,
}

# Column masks of the original readers: 1 keeps the column at that position.
MEASUREMENT_SCATTER_MASK = "11100000000000000"
MEASUREMENT_CLUSTER_MASK = "11101011000000000"
EXPERIMENT_MASK = "10000001"


def masked_schema(schema: T.StructType, mask: str) -> T.StructType:
    """Full-width schema that keeps types only where ``mask`` has a 1.

    Unread positions become strings, so their content can never fail a read.
    """
    fields = []
    for i, flag in enumerate(mask):
        if flag == "1":
            fields.append(schema.fields[i])
        else:
            name = schema.fields[i].name if i < len(schema.fields) else f"_c{i}"
            fields.append(T.StructField(name, T.StringType()))
    return T.StructType(fields)


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mask: str | None = None,
    header: bool = True,
    empty_string_as_null: bool = True,
) -> DataFrame:
    """Read comma-separated text with a fixed schema applied by position.

    With a ``mask``, only the positions marked 1 are kept, and the reader
    parses nothing else. With ``empty_string_as_null=False`` an empty string
    field reads as ``''`` instead of null.
    """
    full = schema if mask is None else masked_schema(schema, mask)
    df = (
        spark.read.schema(full)
        .options(header=header, enforceSchema=True, **_READ_OPTIONS)
        .csv(path)
    )
    kept = [
        f.name for i, f in enumerate(full.fields) if mask is None or mask[i] == "1"
    ]
    cols = []
    for name in kept:
        c = F.col(name)
        if not empty_string_as_null and isinstance(full[name].dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(name))
    return df.select(*cols)


def read_measurements_csv(
    spark: SparkSession, path: str, mask: str | None = None
) -> DataFrame:
    """The instrument export: header, 17 columns; optionally only a masked subset."""
    return read_csv_by_position(spark, path, MEASUREMENT_SCHEMA, mask=mask)


def read_experiments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The experiment sheet export: header, 8 columns, keeping sample_id and researchers.

    Empty fields read as ``''``, never null, and white space inside fields is kept.
    """
    return read_csv_by_position(
        spark, path, EXPERIMENT_SCHEMA, mask=EXPERIMENT_MASK, empty_string_as_null=False
    )


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``cluster_id,ly6c,cd11b,sca1`` lines: saved labelled points or centroids."""
    return read_csv_by_position(spark, path, POINT_SCHEMA, header=False)


_INT_TEXT = r"^[+-]?[0-9]+$"


def _int_field(fields: Column, i: int) -> Column:
    f = F.get(fields, i)
    return F.when(f.rlike(_INT_TEXT), f.try_cast("int"))


def scan_text_lines(
    spark: SparkSession, path: str, bounds=BOUNDS
) -> DataFrame:
    """Parse raw export lines by splitting on commas.

    Field 0 is the sample id; fields 1 and 2 must be integers (optional sign,
    digits only). Lines where either is not such an integer, the header
    included, are dropped, never an error. Lines whose two channels lie in
    ``bounds`` are returned once each, with both channels as doubles.
    """
    lines = spark.read.text(path)
    fields = F.split(lines["value"], ",", -1)
    parsed = lines.select(
        F.get(fields, 0).alias("sample_id"),
        _int_field(fields, 1).alias("fsc_a"),
        _int_field(fields, 2).alias("ssc_a"),
    )
    return parsed.where(valid_scatter_filter(bounds=bounds)).select(
        "sample_id",
        F.col("fsc_a").cast("double").alias("fsc_a"),
        F.col("ssc_a").cast("double").alias("ssc_a"),
    )


def _field(df: DataFrame, name: str) -> Column:
    """A column as it stands in a line: nulls as nothing, times with six decimals, text unchanged."""
    text = F.col(name).cast("string")
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        text = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(F.concat(text, F.lit(".000000")))
    return F.coalesce(text, F.lit(""))


def _write_lines(df: DataFrame, path: str, sep: str, mode: str) -> None:
    df.select(F.concat_ws(sep, *[_field(df, c) for c in df.columns])).write.mode(mode).text(path)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write headerless ``\\n``-terminated lines to a new folder ``path``, every field as it is.

    Nothing is quoted or escaped, so text that holds ``sep`` or a line break
    reads back as more fields or lines. ``mode="overwrite"`` replaces an
    existing folder instead; callers pass it only for folders they own. The
    write is parallel unless ``single_file`` asks for one output file, which
    funnels every row through one task and suits only small outputs.
    """
    _write_lines(df.coalesce(1) if single_file else df, path, sep, mode)


def write_sorted_tsv(
    df: DataFrame, path: str, order: Sequence[Column | str], mode: str = "errorifexists"
) -> None:
    """Write a headerless tab-separated report sorted by ``order`` to a new folder ``path``.

    The global sort range-partitions the rows, so the part files, read in name
    order, list the report in order.
    """
    _write_lines(df.orderBy(*order), path, "\t", mode)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder in order, numbered from 1: ``line_no, line``.

    Part files follow each other by name. Lines end at line feeds only. Lines
    are counted per file first, so files are numbered side by side.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # Each file of a report is read from its start in one piece or in order of its pieces.
    placed = lines.select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    pieces = placed.groupBy("_file", "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_file", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_file", "_piece").orderBy("_at")
    numbered = placed.withColumn("_nth", F.row_number().over(within)).join(pieces, ["_file", "_piece"])
    return numbered.select((F.col("_before") + F.col("_nth")).alias("line_no"), "line")
