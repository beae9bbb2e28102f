"""Column contracts of the stored tables.

Tables are read with these schemas rather than inferred. ``CONTRACTS`` holds
the rules a row must meet before it is appended to a layer (see
``operators.contracts.conform``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = (
    "id bigint, source string, fetched_at timestamp_ntz, payload string, "
    "file_name string, ingested_at timestamp_ntz"
)
PRICES_DDL = (
    "symbol string, exchange string, event_ts timestamp_ntz, open_price decimal(28,12), "
    "high_price decimal(28,12), low_price decimal(28,12), close_price decimal(28,12), "
    "volume decimal(28,12), fetched_at timestamp_ntz, source_row_id bigint, inserted_at timestamp_ntz"
)
OPPORTUNITIES_DDL = (
    "id bigint, base_symbol string, exchange_a string, exchange_b string, price_a decimal(28,12), "
    "price_b decimal(28,12), spread_pct decimal(10,6), spread_abs decimal(28,12), "
    "event_ts_a timestamp_ntz, event_ts_b timestamp_ntz, ts_diff_seconds decimal(10,2), "
    "detected_at timestamp_ntz"
)
LANDING_LINES_DDL = "file_name string, line_no int, landed_at timestamp_ntz, line string"
API_RESPONSES_DDL = (
    "response_id bigint, source string, product_id string, fetched_at timestamp_ntz, "
    "status int, body string"
)
TASK_RUNS_DDL = (
    "query_id string, database_name string, name string, state string, "
    "scheduled_time timestamp_ntz, completed_time timestamp_ntz, return_value string, "
    "error_message string"
)

TABLE_DDL = {
    "market_ticks_raw": RAW_DDL,
    "prices": PRICES_DDL,
    "opportunities": OPPORTUNITIES_DDL,
    "landing_lines": LANDING_LINES_DDL,
    "api_responses": API_RESPONSES_DDL,
    "task_runs": TASK_RUNS_DDL,
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])
