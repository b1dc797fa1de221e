"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import make_arrow_table, make_dataframe

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "  leading,   inner and trailing  ",
    "NUL \x00 and \x1f\x7f controls\x85next\xa0line ",
    "Straße İSTANBUL ΟΔΟΣ café J̌ ̈x ﬁn ª µm",
    "日本語のテキスト 🙂👩‍👩‍👧 𝒳 � ﻿",
    "▁marks▁▁ <s></s><unk><0x41> a<|endoftext|>b <|ENDOFTEXT|>",
    "it's I'LL don't.'s ''d 12,345.6 x_y-z",
    "a" * 3_000 + " " * 70 + "b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words with a skewed frequency distribution resembling natural language."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti to it".split()
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_dataframe("doc_id BIGINT, text STRING", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, operator-internal names and a dotted name, plus a map column."""
    extra_columns = {
        name: lit("mine")
        for name in (*names, "row", "key", "count", "cell", "_salt", "a.b")
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit(1), lit(2))})


def write_corpus(folder: Path, **tables: Iterable) -> str:
    """Write the corpus tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def sample(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the corpus tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
