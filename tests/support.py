"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.queries.definitions import build_sql_definition
from barloom.sources.inputs import TABLE_SCHEMAS


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(schema: str, records: Iterable[Mapping | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting the given columns (all by default)."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def make_bar(
    symbol="A",
    timestamp="2024-01-02",
    source="yahoo",
    close=10.0,
    loaded="2024-06-01",
    **values,
) -> dict:
    """Build a bar record whose OHLC prices default to ``close``."""
    bar_time = parse_utc(timestamp) if isinstance(timestamp, str) else timestamp
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, close)
    return (
        dict(
            symbol=symbol,
            timestamp=bar_time,
            source=source,
            volume=100,
            ingestion_time=parse_utc(loaded),
            **prices,
        )
        | values
    )


def run(run_id=1, symbol_list="A", started_at="2024-03-05T18:00", **flags) -> dict:
    defaults = dict(
        only_alpha=False,
        only_yahoo=False,
        only_finnhub=False,
        dry_run=False,
        save_checkpoint=True,
    )
    return (
        dict(run_id=run_id, run_ts=parse_utc(started_at), symbol_list=symbol_list)
        | defaults
        | flags
    )


def make_response(
    response_id=1,
    source="finnhub",
    body='{"s":"ok"}',
    fetched="2024-03-05T18:01",
    **overrides,
) -> dict:
    request = dict(
        run_id=1,
        position=0,
        symbol="A",
        source=source,
        has_credential=source != "yahoo",
    )
    return (
        dict(
            response_id=response_id,
            fetched_at=parse_utc(fetched),
            http_status=200,
            body=body,
        )
        | request
        | overrides
    )


def write(
    write_id: int, path: str, payload: str, written_at="2024-02-07T18:00"
) -> dict:
    return dict(
        write_id=write_id, path=path, payload=payload, written_at=parse_utc(written_at)
    )


def make_finnhub_json(closes: Mapping[str, float]) -> str:
    """Build a Finnhub JSON payload with one bar per timestamp, using the close for all OHLC prices."""
    timestamps = [int(parse_utc(iso_time).timestamp()) for iso_time in closes]
    return json.dumps(
        {
            "s": "ok",
            "t": timestamps,
            **dict.fromkeys("ohlc", list(closes.values())),
            "v": [1] * len(timestamps),
        }
    )


def list_data_files(root: Path) -> set[Path]:
    """Return the relative paths of all non-hidden files under ``root``."""
    relative_paths = (
        path.relative_to(root) for path in Path(root).rglob("*") if path.is_file()
    )
    return {
        path
        for path in relative_paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    }


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def assert_tables_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a tolerance as summation order can vary."""
    actual = df.toArrow()
    assert [(field.name, _get_type_name(field)) for field in actual.schema] == [
        (field.name, _get_type_name(field)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if not all(map(_values_match, actual_row, expected_row)):
            assert actual_row == expected_row


def _get_type_name(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)
