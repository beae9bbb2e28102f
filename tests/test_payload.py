"""Only texts that are one whole JSON value count as JSON."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spreadwatch.functions import payload as P

# Made-up texts for the test: text, parses, is complete.
TEXTS = [
    ('{"a": 1}', True, True),
    (' [1, 2] ', True, True),
    ("null", True, True),
    ('{"a": 1, "a": 2}', False, True),
    ('{"a": 1} junk', False, False),
    ('{"a": 1}{"b": 2}', False, False),
    ('{"a": 1}, {"b": 2}', False, False),
    ('{"a": 1}]', False, False),
    ("[1, 2]]", False, False),
    ('{"a": 1},"end"', False, False),
    ('{"a": 1},"end"] {}', False, False),
    ("{'a': 1}", False, False),
    ('{"a": ', False, False),
    ("", False, False),
]


def test_text_after_the_first_value_makes_it_broken(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TEXTS], "text string")
    rows = df.select("text", P.parse(F.col("text")).isNotNull().alias("p"), P.complete(F.col("text")).isNotNull().alias("c"))
    assert [tuple(r) for r in rows.collect()] == TEXTS


def test_price_jump_is_relative_to_the_previous_price(spark, scratch_dir):
    from spreadwatch.plans.analytics import price_jumps
    from spreadwatch.schemas import schema

    times = [dt.datetime(2024, 5, 1, 0, m) for m in range(3)]
    keys = "symbol exchange event_ts close_price fetched_at inserted_at".split()
    given = [dict(zip(keys, ("AUSDT", "binance", t, Decimal(c), t, t))) for t, c in zip(times, ("100", "99.005", "97"))]
    rows = [tuple(g.get(n) for n in schema("prices").names) for g in given]
    spark.createDataFrame(rows, schema("prices")).write.parquet(f"{scratch_dir}/prices.parquet")
    assert [float(r.close_price) for r in price_jumps(spark, scratch_dir).collect()] == [97.0]
