"""Read text datasets written by ``tidelake.sinks.text.append_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_text_dataset(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Every line of every appended part (``value`` plus any partition columns, as text).

    Lines end at a line feed only. ``whole=True`` gives one row per part file instead.
    """
    reader = spark.read.option("wholetext", str(whole).lower()).option("lineSep", "\n")
    schema = StructType([StructField(c, StringType()) for c in reader.text(path).columns])
    return reader.schema(schema).text(path)
