"""Data quality checks for silent failures in raw documents: missing bars, schema drift and stale data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    map_entries,
    when,
)

from barloom.functions.json import json_type, get_json_field, with_json
from barloom.functions.logic import any_of
from barloom.operators.documents import documents, hash_payloads
from barloom.operators.flatten import flatten
from barloom.schemas import DOCUMENT_KEY, FILE_KEY, VALUE_COLUMNS
from barloom.session import checkpoint_rows


def compute_document_quality(raw_documents: DataFrame) -> DataFrame:
    """Count the bars and data quality issues in each document, and assign it a ``verdict``."""
    bars = flatten(raw_documents, keep_empty=True)
    is_bar = col("bar_pos").isNotNull()
    issue_counts = {
        "null_times": count_if(is_bar & col("timestamp").isNull()),
        "null_values": count_if(
            is_bar & any_of(col(name).isNull() for name in VALUE_COLUMNS)
        ),
        "repeated_times": F.count("timestamp") - count_distinct("timestamp"),
    }
    document_stats = bars.groupBy(*FILE_KEY, "is_json").agg(
        count_if(is_bar).alias("bars"),
        *(count.alias(name) for name, count in issue_counts.items()),
    )
    verdict = (
        when(~col("is_json"), "invalid_json")
        .when(col("bars") == 0, "no_bars")
        .when(any_of(col(name) > 0 for name in issue_counts), "damaged")
        .otherwise("clean")
    )
    return document_stats.select(
        *DOCUMENT_KEY, verdict.alias("verdict"), "bars", *issue_counts
    )


def detect_schema_drift(raw_documents: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen dates of each top-level field and JSON type, per provider.

    ``share`` is relative to the provider's documents that are JSON objects. To count those in the same pass,
    each one also emits a sentinel entry with a null key.
    """
    entries = map_entries(get_json_field("document", schema="map<string, variant>"))
    field_stats = (
        with_json(raw_documents, "payload", "document")
        .select("source", "fetch_date", inline(array_append(entries, lit(None))))
        .groupBy(
            "source",
            col("key").alias("member"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("document_count"),
            F.min("fetch_date").alias("first_seen"),
            F.max("fetch_date").alias("last_seen"),
        )
        .transform(checkpoint_rows)
    )
    # One row per provider, so it is safe to broadcast.
    object_counts = field_stats.where(col("member").isNull()).select(
        "source", col("document_count").alias("objects")
    )
    named_fields = field_stats.where(col("member").isNotNull()).join(
        broadcast(object_counts), "source"
    )
    return named_fields.withColumn(
        "share", col("document_count") / col("objects")
    ).drop("objects")


def find_stale_periods(writes: DataFrame) -> DataFrame:
    """Find periods of two or more successive fetch dates with an identical payload for a provider and symbol."""
    newest_first = Window.partitionBy("source", "symbol").orderBy(desc("fetch_date"))
    return (
        documents(hash_payloads(writes))
        .withColumn("differs", col("payload") != lag("payload").over(newest_first))
        .withColumn("later_changes", count_if("differs").over(newest_first))
        .groupBy("source", "symbol", "later_changes")
        .agg(
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
            F.count("*").alias("document_count"),
        )
        .where(col("document_count") > 1)
        .withColumn("ongoing", col("later_changes") == 0)
        .drop("later_changes")
    )
