"""Pipeline health: load latency, feed coverage, poll gaps and task runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import payload as P
from ..functions.timecols import day_of, epoch_micros, micros_between, seconds_between, truncate, whole_seconds_between
from ..operators.sequences import previous_values
from ..session import cut_lineage, pin_utc
from ..sources.tables import read_table

LATE_AFTER_S = 600
POLL_GAP_S = 600
PENDING_STATES = ("EXECUTING", "SCHEDULED")
# Relative accuracy of the percentile sketches (rank error about 1/accuracy).
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, name)


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "market_ticks_raw").filter(F.col("ingested_at").isNotNull())


def ingest_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll-to-load delay per source and fetch hour, with late and negative counts."""
    raw = _loaded(spark, tables_dir)
    latency = whole_seconds_between(F.col("ingested_at"), F.col("fetched_at"))
    rows = raw.select("source", truncate(F.col("fetched_at"), "hour").alias("hour"), latency.alias("_lat"))
    return rows.groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_lat").alias("max_latency_s"),
        F.count_if(F.col("_lat") > F.lit(LATE_AFTER_S)).alias("late_rows"),
        F.count_if(F.col("_lat") < F.lit(0)).alias("negative_rows"),
    )


def ingest_latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile poll-to-load delay per source."""
    raw = _loaded(spark, tables_dir)
    lat = seconds_between(F.col("ingested_at"), F.col("fetched_at"))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    per_source = raw.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return per_source.select(
        "source", "rows", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s")
    )


def _observed_symbol(raw: DataFrame) -> DataFrame:
    """Raw rows with ``symbol``: the payload's string 'symbol', else its
    string 'product_id', else NULL."""
    rows = P.with_members(P.with_parsed(raw, "payload"), text="payload", strings=("symbol", "product_id"))
    symbol = F.coalesce(P.string_value("symbol"), P.string_value("product_id"))
    return rows.withColumn("symbol", symbol).drop("_v", *P.member_columns(rows))


def raw_symbol_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw observations per day, source and symbol, with distinct fetches."""
    raw = _read(spark, tables_dir, "market_ticks_raw").select("source", "fetched_at", "payload")
    rows = _observed_symbol(raw).select(day_of(F.col("fetched_at")).alias("day"), "source", "symbol", "fetched_at")
    per_fetch = rows.groupBy("day", "source", "symbol", "fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    return per_fetch.groupBy("day", "source", "symbol").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_fetches")
    )


def payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the raw payloads and their JSON types per day and source, with the number of
    payloads and the lowest id that has them. A changed exchange reply shows as a new row."""
    raw = _read(spark, tables_dir, "market_ticks_raw")
    found = raw.select(day_of(F.col("fetched_at")).alias("day"), "source", "id", F.inline(P.member_types(F.col("payload"))))
    return found.groupBy("day", "source", "path", "json_type").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("id").alias("example_id")
    )


def distinct_symbols_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols per day and source (HyperLogLog++)."""
    raw = _read(spark, tables_dir, "market_ticks_raw").select("source", "fetched_at", "payload")
    rows = _observed_symbol(raw).filter(F.col("symbol").isNotNull())
    return rows.groupBy(day_of(F.col("fetched_at")).alias("day"), "source").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("symbol", DISTINCT_RSD).alias("symbols")
    )


def poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than ten minutes without an observation of a symbol."""
    raw = _read(spark, tables_dir, "market_ticks_raw").select("source", "fetched_at", "payload")
    raw = raw.filter(F.col("source").isin("binance", "coinbase"))
    rows = P.with_members(P.with_parsed(raw, "payload"), text="payload", strings=("symbol", "product_id"))
    symbol = F.when(F.col("source") == F.lit("binance"), P.string_value("symbol")).otherwise(P.string_value("product_id"))
    obs = rows.filter(F.col("_m_is_object")).select("source", symbol.alias("symbol"), "fetched_at")
    fetches = cut_lineage(obs.filter(F.col("symbol").isNotNull()).distinct())
    with_prev = previous_values(fetches, ["source", "symbol"], "fetched_at", [], ["fetched_at"])
    gap_us = micros_between(F.col("fetched_at"), F.col("prev_fetched_at"))
    gaps = with_prev.filter(gap_us > F.lit(POLL_GAP_S * 1_000_000))
    return gaps.select(
        "source",
        "symbol",
        F.col("prev_fetched_at").alias("gap_start"),
        F.col("fetched_at").alias("gap_end"),
        whole_seconds_between(F.col("fetched_at"), F.col("prev_fetched_at")).alias("gap_seconds"),
    )


def _final_state_order(runs_df: DataFrame) -> Column:
    """Preference among rows of one run: finished states first, then the latest
    completion (NULL last), then lowest state, return value and error text."""
    completed = F.col("completed_time")
    return F.struct(
        F.col("state").isin(*PENDING_STATES),
        completed.isNull(),
        -epoch_micros(completed),
        F.col("state"),
        F.col("return_value").isNull(),
        F.col("return_value"),
        F.col("error_message").isNull(),
        F.col("error_message"),
    )


RUN_COLUMNS = [
    "query_id",
    "database_name",
    "name",
    "state",
    "scheduled_time",
    "completed_time",
    "return_value",
    "error_message",
]


def latest_run_states(runs_df: DataFrame) -> DataFrame:
    """One row per query_id: its final state by the preference order."""
    chosen = F.min_by(F.struct(*RUN_COLUMNS[1:]), _final_state_order(runs_df)).alias("_r")
    return runs_df.groupBy("query_id").agg(chosen).select("query_id", *[F.col(f"_r.{c}").alias(c) for c in RUN_COLUMNS[1:]])


def task_run_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The task history collapsed to one final row per run."""
    return latest_run_states(_read(spark, tables_dir, "task_runs"))


def failed_task_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs, successes, failures and skips per deployment and task."""
    runs_df = latest_run_states(_read(spark, tables_dir, "task_runs"))
    failed = F.col("state") == F.lit("FAILED")
    return runs_df.groupBy("database_name", "name", day_of(F.col("scheduled_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == F.lit("SUCCEEDED")).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("state") == F.lit("SKIPPED")).alias("skipped"),
        F.max_by("error_message", F.when(failed, F.struct("scheduled_time", "query_id"))).alias("last_error"),
    )


def task_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, fastest, median, 95th percentile and slowest successful run per task."""
    runs_df = latest_run_states(_read(spark, tables_dir, "task_runs"))
    ok = runs_df.filter((F.col("state") == F.lit("SUCCEEDED")) & F.col("completed_time").isNotNull())
    micros = micros_between(F.col("completed_time"), F.col("scheduled_time"))
    durations = ok.select("database_name", "name", (micros / F.lit(1000)).cast("bigint").alias("ms"))
    return durations.groupBy("database_name", "name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("ms").alias("min_ms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("p95_ms"),
        F.max("ms").alias("max_ms"),
    )


def response_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly replies, failures and rate limits per source and product."""
    resp = _read(spark, tables_dir, "api_responses")
    per_hour = resp.groupBy("source", "product_id", truncate(F.col("fetched_at"), "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("status") >= F.lit(400)).alias("failed"),
        F.count_if(F.col("status") == F.lit(429)).alias("rate_limited"),
    )
    return per_hour.withColumn("failed_share", F.col("failed").cast("double") / F.col("replies").cast("double"))


def detection_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far detection runs behind the market: per detection hour, the delay
    from the later observation of each stored pair to its detection time
    (count, approximate median and 95th percentile, slowest), in seconds."""
    opps = _read(spark, tables_dir, "opportunities").filter(F.col("detected_at").isNotNull())
    delay = seconds_between(F.col("detected_at"), F.greatest("event_ts_a", "event_ts_b"))
    q = F.percentile_approx(delay, [0.5, 0.95], PERCENTILE_ACCURACY)
    per_hour = opps.groupBy(truncate(F.col("detected_at"), "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max(delay).alias("max_s")
    )
    return per_hour.select("hour", "rows", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), "max_s")
