"""A researcher totals table maintained by merging batches, each of which counts once.

The table is a folder with a partition for every batch. Reading adds the batches up. Addition needs no
order, so merges may overlap, and a merge that failed or is repeated is simply written again: of a
batch's rows for one researcher, one counts. Nothing is overwritten or deleted.
"""

import os
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TotalsTable:
    def __init__(self, spark: SparkSession, path: str, key: str = "researcher", value: str = "n_measurements"):
        self.spark = spark
        self.path = path
        self.key = key
        self.value = value
        self.schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.LongType())])

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.sum(self.value).cast("long").alias(self.value))

    def merge(self, batch_id: str, batch: DataFrame) -> None:
        """Add a batch's totals: to those of known researchers, and new researchers as they are.

        A batch that is merged again must have the same totals.
        """
        # Each batch is written into its partition's own folder, so that writers don't meet.
        self._summed(batch).write.mode("append").parquet(os.path.join(self.path, f"batch_id={quote(batch_id, safe='')}"))

    def read(self) -> DataFrame:
        try:
            rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("batch_id", T.StringType())])).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        once = rows.groupBy("batch_id", self.key).agg(F.max(self.value).alias(self.value))
        return self._summed(once)
