"""Increments of a stream stay complete and few to read, also when merging breaks off."""

import pytest

from spreadwatch.operators import flatten
from spreadwatch.schemas import PRICES_DDL
from spreadwatch.streaming import segments, stateful
from spreadwatch.streaming.incremental import raw_changes

from .builders import prices, raw


def _ids(spark, root):
    return sorted(r.id for r in segments.read_segments(spark, root, "id long", 3).collect())


def test_every_increment_is_read_once_from_few_folders(spark, scratch_dir):
    assert _ids(spark, scratch_dir) == []
    for n in range(1, 20):
        segments.append_increment(spark.range(2 * n - 2, 2 * n), scratch_dir, n - 1)
        assert _ids(spark, scratch_dir) == list(range(2 * n))
        segments.merge_segments(spark, scratch_dir, "id long", n, lambda rows: rows.coalesce(1), 3)
        assert _ids(spark, scratch_dir) == list(range(2 * n))
        digits = [n // 3**level % 3 for level in range(3)]
        assert len(segments.segments(spark, scratch_dir, 3)) == sum(digits)


def test_prices_survive_a_merge_that_breaks_off(spark, scratch_dir, monkeypatch):
    source, root, checkpoint = (f"{scratch_dir}/{name}" for name in ("raw", "prices", "checkpoint"))
    stored = prices(spark, [("AUSDT", "binance", "2024-01-02 03:00:00", 1)])
    write = segments.write_batch

    def failing(rows, sink, number):
        if sink.endswith("level=1"):
            raise ConnectionError("made-up loss of the driver")
        write(rows, sink, number)

    def run():
        query = segments.merged_prices(raw_changes(spark, source), stored, root, checkpoint, fanout=2)
        query.awaitTermination()

    # Every poll repeats the one before; the third has nothing that becomes a price.
    for poll, minutes in enumerate([(0, 1), (1, 2), (), (2, 3)]):
        rows = [(10 * poll + m, "binance", f"2024-01-02 03:0{m}:00", '{"symbol": "AUSDT", "lastPrice": 1}') for m in minutes]
        raw(spark, rows or [(99, "binance", "2024-01-02 03:00:00", "null")]).write.mode("append").parquet(source)
        monkeypatch.setattr(segments, "write_batch", failing)
        if poll in (1, 3):
            with pytest.raises(Exception, match="made-up loss"):
                run()
        monkeypatch.setattr(segments, "write_batch", write)
        run()
    found = segments.read_segments(spark, root, PRICES_DDL, 2)
    assert sorted(r.event_ts.minute for r in found.select(*flatten.PRICE_KEY).collect()) == [1, 2, 3]
    assert len(segments.segments(spark, root, 2)) == 1
    assert [tuple(r)[1:] for r in segments.price_counts(stored, found).collect()] == [("binance", 4, 3, 4)]


def test_superseded_updates_drop_out(spark, scratch_dir):
    source, sink, checkpoint = (f"{scratch_dir}/{name}" for name in ("prices", "newest", "checkpoint"))
    for minute in range(10):
        prices(spark, [("AUSDT", "binance", f"2024-01-02 03:{minute:02}:00", minute)]).coalesce(1).write.mode("append").parquet(source)
        newest = stateful.latest_prices(stateful.stream_table(spark, source, PRICES_DDL))
        stateful.run_updates(newest, stateful.merge_latest_prices, sink, checkpoint).awaitTermination()
    updates = segments.read_segments(spark, sink, stateful.LATEST_DDL)
    assert [r.newest.event_ts.minute for r in updates.collect()] == [9]
    assert [r.event_ts.minute for r in stateful.current_latest_prices(spark, sink).collect()] == [9]
