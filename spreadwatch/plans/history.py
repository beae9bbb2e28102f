"""Analyses over the whole price history: candles, a common minute grid, and what gaps owe to timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.spread import SPREAD_LIMIT_PCT, reaches, spread_double, spread_pct
from ..functions.symbols import CANDLE_EXCHANGE, TICKER_EXCHANGE
from ..functions.timecols import MICROS_PER_MINUTE, MICROS_PER_SECOND, epoch_micros, from_epoch_micros, micros_between, truncate
from ..operators.matching import DEFAULT_PCT, DEFAULT_TOLERANCE_S, match_quotes, match_sides, with_base_symbol
from ..session import cut_lineage, pin_utc
from ..sources.tables import read_table

CANDLE_SECONDS = 60


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(pin_utc(spark), tables_dir, "prices")


def _nulls_last(*columns: str) -> Column:
    return F.struct(*[c for name in columns for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles rolled up to hours per product, with the minutes they cover.

    Of rows that repeat a candle the one stored first counts. Both steps are aggregates
    that combine before the shuffle, so a busy product is never sorted in one task.
    """
    rows = _prices(spark, tables_dir).filter(F.col("exchange") == CANDLE_EXCHANGE)
    first = F.min(_nulls_last("inserted_at", "close_price", "volume", "open_price", "high_price", "low_price"))
    candles = rows.groupBy("symbol", "event_ts").agg(first.alias("c")).select("symbol", "event_ts", "c.*")
    opened = F.when(F.col("open_price").isNotNull(), F.col("event_ts"))
    return candles.groupBy("symbol", truncate(F.col("event_ts"), "hour").alias("hour")).agg(
        F.min_by("open_price", opened).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "event_ts").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("minutes"),
    )


def forming_candle_spreads(
    spark: SparkSession, tables_dir: str, pct: float = DEFAULT_PCT, tolerance_s: int = DEFAULT_TOLERANCE_S
) -> DataFrame:
    """Matched pairs and gaps per asset, and those whose candle was fetched before its minute was over."""
    prices = _prices(spark, tables_dir)
    pairs = match_sides(prices, prices, tolerance_s, ["fetched_at"]).filter(F.least("price_a", "price_b") > 0)
    gap = reaches(F.col("price_a"), F.col("price_b"), pct)
    forming = micros_between(F.col("fetched_at_b"), F.col("event_ts_b")) < CANDLE_SECONDS * MICROS_PER_SECOND
    return pairs.groupBy("base_symbol").agg(
        F.count("*").alias("pairs"),
        F.count_if(gap).alias("gaps"),
        F.count_if(forming).alias("forming_pairs"),
        F.count_if(forming & gap).alias("forming_gaps"),
    )


def _next_value(times: DataFrame, values: DataFrame, group: str, at: str, value: str) -> DataFrame:
    """``times`` with the ``value`` of the first row of ``values`` later than ``at``, of the same ``group``.

    Both are cut into hours. Within an hour, going back in time, the last value met is the next
    one; an hour without a later value takes the first of the nearest later hour that has any.
    """
    marked = times.withColumn(value, F.lit(None).cast(values.schema[value].dataType)).withColumn("_asks", F.lit(True))
    both = marked.unionByName(values.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("_hour", truncate(F.col(at), "hour"))
    # Going back, a question comes before values of its own time, which are not later.
    back = Window.partitionBy(group, "_hour").orderBy(F.desc(at), F.desc("_asks")).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_next", F.last(value, ignorenulls=True).over(back))
    hours = both.groupBy(group, "_hour").agg(F.min_by(value, F.when(~F.col("_asks"), F.col(at))).alias("_first"))
    later = Window.partitionBy(group).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_carried", F.last("_first", ignorenulls=True).over(later)).drop("_first")
    found = both.filter("_asks").join(hours, [group, "_hour"]).withColumn(value, F.coalesce("_next", "_carried"))
    return found.select(*times.columns, value)


def opportunity_persistence(
    spark: SparkSession, tables_dir: str, pct: float = DEFAULT_PCT, tolerance_s: int = DEFAULT_TOLERANCE_S
) -> DataFrame:
    """Each stored opportunity with the gap at its asset's next matched pair, and whether it was still open.

    In the next pair both observations are later than the opportunity's own. Pairs shortly after it are
    joined by time and tested one by one. Of later ones the first moment is enough, since no pair is
    further apart than the tolerance; it is searched by the hour, so no task holds an asset's history.
    """
    prices = _prices(spark, tables_dir)
    a, b = F.col("price_a"), F.col("price_b")
    pairs = match_quotes(prices, tolerance_s).filter(F.least(a, b) > 0)
    # The least of these is the earliest moment and its narrowest gap, which is open only if all gaps are.
    width = F.coalesce(spread_pct(a, b).cast("decimal(11,6)"), F.lit(SPREAD_LIMIT_PCT).cast("decimal(11,6)"))
    state = F.struct(F.col("event_ts_a").alias("at"), width.alias("width"), reaches(a, b, pct).alias("open")).alias("next")
    pairs = cut_lineage(pairs.select("base_symbol", "event_ts_a", "event_ts_b", state))

    slack, span = (tolerance_s + 1) * MICROS_PER_SECOND, 2 * (tolerance_s + 1) * MICROS_PER_SECOND
    micros_a, micros_b = epoch_micros(F.col("event_ts_a")), epoch_micros(F.col("event_ts_b"))
    low, high = F.greatest(micros_a, micros_b - slack), F.greatest(micros_a, micros_b) + slack
    asked = read_table(spark, tables_dir, "opportunities").select("id", "base_symbol", "event_ts_a", "event_ts_b")
    buckets = F.sequence(F.floor(low / span), F.floor(high / span))
    close = pairs.select("base_symbol", F.col("event_ts_b").alias("next_b"), "next", F.floor(micros_a / span).alias("bucket"))
    near = (
        asked.withColumn("bucket", F.explode(buckets))
        .join(close, ["base_symbol", "bucket"])
        .filter((F.col("next.at") > F.col("event_ts_a")) & (F.col("next_b") > F.col("event_ts_b")))
        .groupBy("id")
        .agg(F.min("next").alias("near"))
    )
    moments = pairs.groupBy("base_symbol", F.col("event_ts_a").alias("moment")).agg(F.min("next").alias("far"))
    far = _next_value(asked.withColumn("moment", from_epoch_micros(high)), moments, "base_symbol", "moment", "far")
    found = far.join(near, "id", "left").withColumn("next", F.coalesce("near", "far"))
    return found.select(
        "id",
        "base_symbol",
        "event_ts_a",
        "event_ts_b",
        F.col("next.at").alias("next_event_ts_a"),
        F.when(F.col("next.width") < SPREAD_LIMIT_PCT, F.col("next.width")).cast("decimal(10,6)").alias("next_spread_pct"),
        F.col("next.open").alias("still_open"),
    )


def minute_prices(spark: SparkSession, tables_dir: str, hold_s: int = 600) -> DataFrame:
    """Both exchanges' prices of every asset at every whole minute, each held for up to ``hold_s`` seconds.

    A price is written to the minutes until the next one of its hour takes over. Only the last price of
    an hour runs on into minutes that a later one may hold, and there the newest wins.
    """
    prices = with_base_symbol(_prices(spark, tables_dir)).filter(F.col("base_symbol").isNotNull())
    at = epoch_micros(F.col("event_ts"))
    newest = F.min(F.struct((-at).alias("before"), "symbol", "close_price")).alias("n")
    key = ["base_symbol", "exchange"]
    first = F.ceil(at / MICROS_PER_MINUTE)
    held = prices.groupBy(*key, first.alias("minute")).agg(newest)
    hour = Window.partitionBy(*key, F.floor(F.col("minute") / 60)).orderBy("minute")
    last = F.floor((hold_s * MICROS_PER_SECOND - F.col("n.before")) / MICROS_PER_MINUTE)
    held = held.withColumn("last", F.least(last, F.lead("minute").over(hour) - 1)).filter("last >= minute")
    grid = held.select(*key, "n", F.explode(F.sequence("minute", "last")).alias("minute"))
    current = grid.groupBy("base_symbol", "minute").agg(
        *[F.min(F.when(F.col("exchange") == e, F.col("n"))).alias(e) for e in (TICKER_EXCHANGE, CANDLE_EXCHANGE)]
    )
    a, b = F.col(f"{TICKER_EXCHANGE}.close_price"), F.col(f"{CANDLE_EXCHANGE}.close_price")
    micros = F.col("minute") * MICROS_PER_MINUTE
    age = lambda e: F.floor((micros + F.col(f"{e}.before")) / MICROS_PER_SECOND).cast("bigint")
    return current.select(
        "base_symbol",
        from_epoch_micros(micros).alias("minute"),
        a.alias("binance_price"),
        b.alias("coinbase_price"),
        age(TICKER_EXCHANGE).alias("binance_age"),
        age(CANDLE_EXCHANGE).alias("coinbase_age"),
        spread_pct(a, b).alias("spread_pct"),
    )


def exact_medians(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The lower median of ``value`` (0 or more) per group, without bringing a group together.

    Counts of narrow ranges of values tell which range holds the median, and only the
    distinct values of that range are put in order.
    """
    counts = values.groupBy(*groups, value).agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", F.when(F.col(value) > 0, F.floor(F.log(value) * 1000)).otherwise(F.lit(-(1 << 40))))
    ranges = counts.groupBy(*groups, "range").agg(F.sum("n").alias("held"))
    group = Window.partitionBy(*groups)
    ranges = ranges.withColumns({
        "up_to": F.sum("held").over(group.orderBy("range")), "rank": F.ceil(F.sum("held").over(group) / 2)
    }).filter(F.col("rank").between(F.col("up_to") - F.col("held") + 1, F.col("up_to")))
    within = Window.partitionBy(*groups).orderBy(value)
    place = F.col("up_to") - F.col("held") + F.sum("n").over(within)
    return (
        counts.join(ranges, [*groups, "range"])
        .withColumn("place", place)
        .filter("place >= rank")
        .groupBy(*groups)
        .agg(F.min(value).alias(value))
    )


def pairing_offsets(spark: SparkSession, tables_dir: str, pct: float = DEFAULT_PCT, minutes: int = 5) -> DataFrame:
    """Gaps between tickers and candles paired up to ``minutes`` earlier or later, per pair of symbols and offset."""
    prices = with_base_symbol(_prices(spark, tables_dir)).filter("close_price > 0")
    minute = F.floor(epoch_micros(F.col("event_ts")) / MICROS_PER_MINUTE)
    side = lambda exchange, s: prices.filter(F.col("exchange") == exchange).select(
        "base_symbol", F.col("symbol").alias(f"symbol_{s}"), F.col("close_price").alias(f"price_{s}"), minute.alias("minute")
    )
    offsets = F.explode(F.sequence(F.lit(-minutes), F.lit(minutes))).alias("offset_minutes")
    tickers = side(TICKER_EXCHANGE, "a").select("*", offsets).withColumn("minute", F.col("minute") + F.col("offset_minutes"))
    pairs = tickers.join(side(CANDLE_EXCHANGE, "b"), ["base_symbol", "minute"])
    a, b = F.col("price_a"), F.col("price_b")
    groups = ["symbol_a", "symbol_b", "offset_minutes"]
    found = cut_lineage(pairs.select(*groups, reaches(a, b, pct).alias("gap"), spread_double(a, b).alias("median_gap_pct")))
    counts = found.groupBy(*groups).agg(F.count("*").alias("pairs"), F.count_if("gap").alias("gaps"))
    return counts.join(exact_medians(found, groups, "median_gap_pct"), groups)
