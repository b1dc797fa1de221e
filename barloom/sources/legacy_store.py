"""Reader for legacy bar stores with string values, in any location and partition layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.times import format_utc
from barloom.schemas import LEGACY_BARS_SCHEMA
from barloom.sources.files import StoragePath


def read_legacy_store(spark: SparkSession, root: str) -> DataFrame:
    """Read a store into ``LEGACY_BARS_SCHEMA``. Its ``timestamp`` column may hold strings or timestamps."""
    path = StoragePath(spark, str(root)).pattern
    # Infer only the timestamp type: full schema inference would turn a symbol such as 0700 into a number.
    timestamp_type = dict(spark.read.parquet(path).dtypes)["timestamp"]
    df = spark.read.schema(
        LEGACY_BARS_SCHEMA.replace("timestamp STRING", f"timestamp {timestamp_type}")
    ).parquet(path)
    if timestamp_type != "string":
        df = df.withColumn("timestamp", format_utc("timestamp"))
    # An empty symbol is read back from a partition folder name as null.
    return df.fillna("", ["symbol"]).select(
        *StructType.fromDDL(LEGACY_BARS_SCHEMA).names
    )
