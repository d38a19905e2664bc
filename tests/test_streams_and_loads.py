"""Streams survive a stop and restart; incremental loads are order-safe and idempotent."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dashlake.jobs import ports as port_jobs
from dashlake.plans import energy, ports, sales
from dashlake.sources import current_table
from dashlake.streaming import energy_stream, port_stream, sales_stream


def _split_feed(src: str, sort_key: str, parts: int) -> list[str]:
    """Write a table as `parts` files in `sort_key` order; return their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(sort_key, "ascending")]))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _feed_dir(paths: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_energy_stream_restart_equals_batch(spark, odd_dir):
    parts = _split_feed(os.path.join(odd_dir, "grid_intervals.parquet"), "published_at", 4)
    feed = _feed_dir(parts[:2])
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    energy_stream.ingest_readings(spark, feed, warehouse, files_per_batch=1)
    for p in parts[2:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    energy_stream.ingest_readings(spark, feed, warehouse, files_per_batch=1)
    energy_stream.ingest_readings(spark, feed, warehouse, files_per_batch=1)
    cols = energy_stream.INGEST_COLUMNS
    streamed = energy_stream.read_current_readings(spark, warehouse)
    expected = energy.current_intervals(spark.read.parquet(os.path.join(odd_dir, "grid_intervals.parquet")))
    assert _rows(streamed, cols) == _rows(expected, cols)
    daily = energy_stream.read_daily_match(spark, warehouse)
    expected_daily = energy.match_residual_by_day(expected).select(*energy_stream.DAILY_COLUMNS)
    assert _rows(daily, energy_stream.DAILY_COLUMNS) == _rows(expected_daily, energy_stream.DAILY_COLUMNS)


def test_port_stream_restart_equals_batch(spark, odd_dir):
    src = os.path.join(odd_dir, "port_days_raw.parquet")
    parts = _split_feed(src, "source_file", 3)
    feed = _feed_dir(parts[:1])
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    port_stream.ingest_port_files(spark, feed, warehouse, files_per_batch=1)
    for p in parts[1:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    port_stream.ingest_port_files(spark, feed, warehouse, files_per_batch=1)
    expected = ports.current_port_days(ports.clean_port_rows(ports.typed_port_rows(spark.read.parquet(src))))
    cols = port_stream.INGEST_COLUMNS
    streamed = port_stream.read_port_days(spark, warehouse)
    assert _rows(streamed, cols) == _rows(expected, cols)
    assert port_stream.daily_calls(streamed).count() == expected.count()


@pytest.mark.parametrize("failing_write", [1, 2, 3, 4])
def test_port_stream_stopped_after_any_write(spark, odd_dir, monkeypatch, failing_write):
    src = os.path.join(odd_dir, "port_days_raw.parquet")
    feed = _feed_dir(_split_feed(src, "source_file", 2))
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written, write = [], port_stream.write_batch

    def write_then_stop(*args):
        write(*args)
        written.append(args[1])
        if len(written) == failing_write:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(port_stream, "write_batch", write_then_stop)
    with pytest.raises(Exception, match="stopped by the test"):
        port_stream.ingest_port_files(spark, feed, warehouse, files_per_batch=1)
    port_stream.ingest_port_files(spark, feed, warehouse, files_per_batch=1)
    typed = ports.typed_port_rows(spark.read.parquet(src))
    cols = port_stream.INGEST_COLUMNS
    assert _rows(port_stream.read_port_days(spark, warehouse), cols) == _rows(
        ports.current_port_days(ports.clean_port_rows(typed)), cols)
    rejected = spark.read.parquet(os.path.join(warehouse, "quarantine"))
    assert rejected.count() == ports.quarantined_port_rows(typed).count()


@pytest.mark.parametrize("failing_write", [1, 2])
def test_energy_stream_stopped_after_any_write(spark, odd_dir, monkeypatch, failing_write):
    src = os.path.join(odd_dir, "grid_intervals.parquet")
    feed = _feed_dir(_split_feed(src, "published_at", 2))
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written, write = [], energy_stream.write_batch

    def write_then_stop(*args):
        write(*args)
        written.append(args[1])
        if len(written) == failing_write:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(energy_stream, "write_batch", write_then_stop)
    with pytest.raises(Exception, match="stopped by the test"):
        energy_stream.ingest_readings(spark, feed, warehouse, files_per_batch=1)
    energy_stream.ingest_readings(spark, feed, warehouse, files_per_batch=1)
    cols = energy_stream.INGEST_COLUMNS
    assert _rows(energy_stream.read_current_readings(spark, warehouse), cols) == _rows(
        energy.current_intervals(spark.read.parquet(src)), cols)


def test_sales_stream_restart_counts_repeats_once(spark, odd_dir):
    src = os.path.join(odd_dir, "order_lines.parquet")
    parts = _split_feed(src, "order_id", 3)
    # A repeated export arrives again in a later file (copies of parts[0]).
    feed = _feed_dir(parts[:2])
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales_stream.ingest_order_lines(spark, feed, warehouse, files_per_batch=1)
    os.link(parts[2], os.path.join(feed, os.path.basename(parts[2])))
    os.link(parts[0], os.path.join(feed, "again-" + os.path.basename(parts[0])))
    paths = sales_stream.ingest_order_lines(spark, feed, warehouse, files_per_batch=1)
    got = sales_stream.read_hourly_table(spark, paths["hourly"])
    expected = sales_stream.hourly_orders(sales.clean_order_lines(spark.read.parquet(src)))
    assert _rows(got, sales_stream.HOURLY_COLUMNS) == _rows(expected, sales_stream.HOURLY_COLUMNS)


def _clean_port_rows(spark, rows):
    schema = ", ".join(f"`{c}` string" for c in ports.RAW_COLUMNS)
    full = []
    for date, pid, name, iso, obj, file in rows:
        r = {c: "1" for c in ports.RAW_COLUMNS}
        r.update(date=date, portid=pid, portname=name, ISO3=iso, ObjectId=obj, source_file=file)
        full.append(tuple(r[c] for c in ports.RAW_COLUMNS))
    return ports.clean_port_rows(ports.typed_port_rows(spark.createDataFrame(full, schema)))


@pytest.fixture(scope="module")
def monthly_files(spark):
    # Made-up deliveries: members recur, change case, lack an id, and a new port appears later.
    return _clean_port_rows(spark, [
        ("2020-01-01", "p2", "Beta", "BBB", "1", "ports_2020-01.csv"),
        ("2020-01-01", "p1", "alpha", None, "2", "ports_2020-01.csv"),
        ("2020-01-02", "p1", "Alpha", "AAA", "3", "ports_2020-01.csv"),
        ("2020-01-02", None, "Gamma", "CCC", "4", "ports_2020-01.csv"),
        ("2020-02-01", "p1", "ALPHA", "AAA", "5", "ports_2020-02.csv"),
        ("2020-02-01", "p0", "Delta", "DDD", "6", "ports_2020-02.csv"),
        ("2020-03-01", "", "gamma", "CCC", "7", "ports_2020-03.csv"),
        ("2020-03-01", "p3", "Eps", "EEE", "8", "ports_2020-03.csv"),
    ]).cache()


def test_incremental_load_file_by_file_equals_catch_up(spark, monthly_files):
    cols = ["port_key", "port_id", "port_name", "iso3", "first_file"]
    one = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_file = _rows(port_jobs.load_port_files_in_order(spark, monthly_files, one, one_file_at_a_time=True), cols)
    two = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    caught_up = _rows(port_jobs.load_port_files_in_order(spark, monthly_files, two), cols)
    assert by_file == caught_up
    # A missing id sorts as empty text; the empty id of the March file matches it.
    assert by_file == sorted([
        (1, None, "Gamma", "CCC", "ports_2020-01.csv"),
        (2, "p1", "Alpha", "AAA", "ports_2020-01.csv"),
        (3, "p2", "Beta", "BBB", "ports_2020-01.csv"),
        (4, "p0", "Delta", "DDD", "ports_2020-02.csv"),
        (5, "p3", "Eps", "EEE", "ports_2020-03.csv"),
    ], key=repr)


def test_incremental_load_rerun_is_noop(spark, monthly_files):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = port_jobs.load_port_files_in_order(spark, monthly_files, warehouse)
    before = _rows(first, first.columns)
    fact_before = spark.read.parquet(os.path.join(warehouse, "fact_port_days")).count()
    assert port_jobs.apply_port_files(spark, monthly_files, warehouse) == 0
    again = spark.read.parquet(os.path.join(warehouse, "dim_port"))
    assert _rows(again.select(*first.columns), first.columns) == before
    assert spark.read.parquet(os.path.join(warehouse, "fact_port_days")).count() == fact_before
    assert fact_before == monthly_files.count()


def test_upsert_twice_changes_nothing(spark, odd_dir):
    from dashlake.jobs.energy import read_current_table, upsert_readings

    raw = spark.read.parquet(os.path.join(odd_dir, "grid_intervals.parquet"))
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "current")
    upsert_readings(raw, table)
    once = _rows(read_current_table(spark, table), energy.READING_COLUMNS)
    upsert_readings(raw.filter(F.col("zone_id").isNotNull()), table)
    assert _rows(read_current_table(spark, table), energy.READING_COLUMNS) == once


def test_port_upsert_any_file_order(spark, odd_dir):
    from dashlake.jobs.ports import read_current_table, upsert_port_days

    raw = spark.read.parquet(os.path.join(odd_dir, "port_days_raw.parquet"))
    clean = ports.clean_port_rows(ports.typed_port_rows(raw)).cache()
    files = sorted(r[0] for r in clean.select("source_file").distinct().collect())
    groups = [files[i::3] for i in range(3)]
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "current")
    # Interleaved groups of files applied out of order, one group twice: a later file must still win.
    for group in [groups[2], groups[1], groups[0], groups[2]]:
        upsert_port_days(clean.filter(F.col("source_file").isin(group)), table)
    expected = ports.current_port_days(clean)
    cols = ports.CURRENT_COLUMNS
    assert _rows(read_current_table(spark, table), cols) == _rows(expected, cols)


def test_running_feed_then_catch_up(spark, odd_dir):
    parts = _split_feed(os.path.join(odd_dir, "grid_intervals.parquet"), "published_at", 3)
    feed = _feed_dir(parts[:2])
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    query = energy_stream.start_reading_feed(spark, feed, warehouse, every="1 second", files_per_batch=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    os.link(parts[2], os.path.join(feed, os.path.basename(parts[2])))
    energy_stream.ingest_readings(spark, feed, warehouse)
    expected = energy.current_intervals(spark.read.parquet(os.path.join(odd_dir, "grid_intervals.parquet")))
    cols = energy_stream.INGEST_COLUMNS
    assert _rows(energy_stream.read_current_readings(spark, warehouse), cols) == _rows(expected, cols)


@pytest.mark.parametrize("stream, key, table, ingest, stops", [
    (energy_stream, "published_at", "grid_intervals", energy_stream.ingest_readings, range(1, 11)),
    (port_stream, "source_file", "port_days_raw", port_stream.ingest_port_files, range(1, 13, 3))])
def test_streams_stopped_after_writes_and_merges(spark, odd_dir, monkeypatch, stream, key, table, ingest, stops):
    """Every write and merge is followed by a stop in turn; the next run must still end with the batch result."""
    src = os.path.join(odd_dir, f"{table}.parquet")
    feed = _feed_dir(_split_feed(src, key, 3))
    monkeypatch.setattr(current_table.CurrentTable.merge_now_and_then, "__defaults__", (2,))
    write, rebuild = stream.write_batch, current_table.rebuild_table
    if stream is energy_stream:
        current = energy.current_intervals(spark.read.parquet(src))
        expected = [_rows(current, energy.READING_COLUMNS), _rows(energy.match_residual_by_day(current), energy_stream.DAILY_COLUMNS)]
        found = lambda w: [_rows(energy_stream.read_current_readings(spark, w), energy.READING_COLUMNS),
                           _rows(energy_stream.read_daily_match(spark, w), energy_stream.DAILY_COLUMNS)]
    else:
        current = ports.current_port_days(ports.clean_port_rows(ports.typed_port_rows(spark.read.parquet(src))))
        expected = [_rows(current, ports.CURRENT_COLUMNS), _rows(port_stream.daily_calls(current), port_stream.DAILY_COLUMNS)]
        found = lambda w: [_rows(port_stream.read_port_days(spark, w), ports.CURRENT_COLUMNS),
                           _rows(port_stream.read_daily_calls(spark, w), port_stream.DAILY_COLUMNS)]
    for stop in stops:
        warehouse, done = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []

        def then_stop(action):
            def run(*args):
                out = action(*args)
                done.append(args[1])
                if len(done) == stop:
                    raise RuntimeError("stopped by the test")
                return out
            return run

        monkeypatch.setattr(stream, "write_batch", then_stop(write))
        monkeypatch.setattr(current_table, "rebuild_table", then_stop(rebuild))
        try:
            ingest(spark, feed, warehouse, files_per_batch=1)
        except Exception as error:
            assert "stopped by the test" in str(error)
        ingest(spark, feed, warehouse, files_per_batch=1)
        assert any("merged" in path for path in done)
        assert found(warehouse) == expected, stop


def test_a_cut_merge_is_not_read_and_untouched_months_stay(spark):
    """Made-up deliveries: the second touches one of two months, and a third merge breaks off."""
    table = current_table.CurrentTable(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "id string, day date, v int", ["id", "day"], ["v"], "day")
    rows = lambda *found: spark.createDataFrame(found, "id string, d string, v int").select("id", F.to_date("d").alias("day"), "v")
    values = lambda: sorted((r.id or "", str(r.day), r.v) for r in table.read(spark).collect())
    table.upsert(rows((None, "2020-01-01", 1), ("a", "2020-02-01", 5)))
    january = table._months(spark)["month=2020-01"]
    table.upsert(rows(("a", "2020-02-01", 3), ("a", "2020-02-02", 1), ("a", "2020-02-02", 2)))
    state = [("", "2020-01-01", 1), ("a", "2020-02-01", 5), ("a", "2020-02-02", 2)]
    assert values() == state and table._months(spark)["month=2020-01"] == january
    cut = os.path.join(table.path, "merged", "0000000009-cut")
    rows(("a", "2020-02-01", 99)).write.parquet(os.path.join(cut, "month=2020-02"))
    assert values() == state
    current_table.write_batch(rows((None, "2020-01-01", 7)), table.changes, 3)
    assert table.waiting(spark) == [3] and values() == [("", "2020-01-01", 7), *state[1:]]
    assert len(table.outdated(spark)) == 3


def test_a_larger_batch_of_order_lines_is_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    """Made-up lines: 900 of them, three to an order."""
    source, tasks, append = str(tmp_path / "order_lines"), [], sales_stream.append_new_keys
    spark.range(900).selectExpr(
        "id line_id", "id div 3 order_id", "'a_s' item_code", "2 quantity", "date'2022-01-03' order_date", "'12:00:00' order_time", "cast(1 as decimal(10,2)) unit_price",
        "cast(2 as decimal(18,2)) total_price", "'S' size", "'Garden' category", "'Salt' ingredients", "'A' item_name").write.parquet(source)

    def counted(lines, *rest):
        tasks.append(lines.rdd.getNumPartitions())
        return append(lines, *rest)

    monkeypatch.setattr(sales_stream, "LINES_PER_TASK", 10)
    monkeypatch.setattr(sales_stream, "append_new_keys", counted)
    paths = sales_stream.ingest_order_lines(spark, source, str(tmp_path / "warehouse"))
    assert tasks == [90]
    assert [tuple(r)[1:4] for r in sales_stream.read_hourly_table(spark, paths["hourly"]).collect()] == [(12, 300, 1800)]
