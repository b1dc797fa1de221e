"""Scalable global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from barloom.session import checkpoint_rows


def with_row_index(
    df: DataFrame, order_cols: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index ordered by ``order_cols``.

    Each range partition is numbered independently, and only the partition sizes go to a single task. Range
    boundaries come from sampling, so the partitions are checkpointed before they are counted.
    """
    partitioned = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    partitioned = checkpoint_rows(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_sizes = partitioned.groupBy("_range").agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(lit(0)).orderBy("_range")
    ) - col("rows")
    # One row per partition, so it is safe to broadcast.
    offsets = broadcast(
        partition_sizes.select(
            "_range", (preceding_rows - col("first_id")).alias("_shift")
        )
    )
    indexed = partitioned.join(offsets, "_range").withColumn(
        index_col, col("_id") + col("_shift")
    )
    return indexed.drop("_range", "_id", "_shift")
