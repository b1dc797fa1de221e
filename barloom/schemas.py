"""Column groups and explicit schemas for all input and output tables."""

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

SERIES_KEY = ("symbol", "source")
BAR_KEY = ("symbol", "timestamp", "source")
BAR_COLUMNS = (*BAR_KEY, *VALUE_COLUMNS, "ingestion_time")
BAR_PARTITION_COLUMNS = ("symbol", "year", "month")
REQUEST_KEY = ("run_id", "position", "source")
DOCUMENT_KEY = ("source", "fetch_date", "symbol")
FILE_KEY = ("zone", *DOCUMENT_KEY)

WATCH_LIST_SCHEMA = "position BIGINT, symbol STRING"

RUNS_SCHEMA = """
    run_id BIGINT, run_ts TIMESTAMP, symbol_list STRING,
    only_alpha BOOLEAN, only_yahoo BOOLEAN, only_finnhub BOOLEAN, dry_run BOOLEAN, save_checkpoint BOOLEAN
"""

RESPONSES_SCHEMA = """
    response_id BIGINT, run_id BIGINT, position INT, symbol STRING, source STRING, fetched_at TIMESTAMP,
    has_credential BOOLEAN, transport_error STRING, http_status INT, retry_after STRING, body STRING
"""

FILE_WRITES_SCHEMA = (
    "write_id BIGINT, path STRING, written_at TIMESTAMP, payload STRING"
)

CANDLE_SCHEMA = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
BARS_SCHEMA = f"symbol STRING, timestamp TIMESTAMP, source STRING, {CANDLE_SCHEMA}, ingestion_time TIMESTAMP"
PARTITIONED_BARS_SCHEMA = f"{BARS_SCHEMA}, year INT, month INT"
STAGED_BARS_SCHEMA = f"row_id BIGINT, {BARS_SCHEMA}"

LEGACY_BARS_SCHEMA = """
    symbol STRING, timestamp STRING, source STRING,
    open STRING, high STRING, low STRING, close STRING, volume STRING, ingestion_time TIMESTAMP
"""

LANDING_RECORDS_SCHEMA = """
    source STRING, fetch_date DATE, symbol STRING, storage_key STRING,
    run_id BIGINT, position INT, response_id BIGINT, fetched_at TIMESTAMP, payload STRING
"""

RUN_SUMMARIES_SCHEMA = """
    run_id BIGINT, storage_key STRING,
    total BIGINT, fetched BIGINT, errors BIGINT, fetched_selected BIGINT,
    per_symbol ARRAY<STRUCT<
        position: INT, symbol: STRING,
        alpha_status: STRING, yahoo_status: STRING, finnhub_status: STRING,
        alpha_error: STRING, yahoo_error: STRING, finnhub_error: STRING>>,
    run_date DATE
"""
