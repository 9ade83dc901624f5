"""Streaming jobs survive a stop and restart: the final rows equal the batch definition.

Each test drops the table's rows into a landing folder as several files in arrival
order, runs the stream over the first files, stops, adds the rest, and resumes
from the same checkpoint. A further run with nothing new must change nothing.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from shopstay import jobs
from shopstay.plans import sql as refsql
from shopstay.sources.tables import table_path
from shopstay.streaming import jobs as streams

from helpers import assert_same_rows


def land_in_order(source: str, column: str, parts: int) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files by ``column`` order; return the folder and file paths."""
    table = pq.read_table(source)
    order = pc.sort_indices(table, sort_keys=[(column, "ascending")])
    table = table.take(order)
    stage = tempfile.mkdtemp(prefix="stage-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="landing-"), files


def drop(files, landing):
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def restart_run(spark, source, column, run, parts=6):
    landing, files = land_in_order(source, column, parts)
    schema = spark.read.parquet(source).schema
    dest = tempfile.mkdtemp(prefix="stream-out-")
    checkpoint = os.path.join(dest, "_checkpoint")
    drop(files[: parts // 2], landing)
    run(streams.landing_stream(spark, landing, schema, max_files_per_trigger=1), dest, checkpoint)
    drop(files[parts // 2:], landing)
    run(streams.landing_stream(spark, landing, schema, max_files_per_trigger=1), dest, checkpoint)
    return dest, lambda: run(streams.landing_stream(spark, landing, schema), dest, checkpoint)


def test_daily_revenue_restart(spark, small_dir):
    lines = spark.read.parquet(table_path(small_dir, "order_lines"))
    dest, again = restart_run(
        spark, table_path(small_dir, "shop_orders"), "loaded_at",
        lambda s, d, c: streams.daily_revenue(s, lines, d, c),
    )
    sql = refsql.reference_sql("streaming_daily_revenue")
    assert_same_rows(streams.read_daily_revenue(spark, dest), small_dir, sql, min_rows=1)
    again()
    assert_same_rows(streams.read_daily_revenue(spark, dest), small_dir, sql, min_rows=1)


def test_late_orders_restart(spark, small_dir):
    dest, again = restart_run(
        spark, table_path(small_dir, "shop_orders"), "loaded_at",
        lambda s, d, c: streams.late_orders(s, os.path.join(d, "days"), c),
    )
    sql = refsql.reference_sql("streaming_late_orders")
    assert_same_rows(streams.read_late_orders(spark, os.path.join(dest, "days")), small_dir, sql, min_rows=1)
    again()
    assert_same_rows(streams.read_late_orders(spark, os.path.join(dest, "days")), small_dir, sql, min_rows=1)


def test_arrivals_restart_with_repeats_across_files(spark, small_dir, odd_dir):
    # odd bookings repeat rows; sorting by id spreads some repeats over different files
    dest, _again = restart_run(
        spark, table_path(odd_dir, "bookings"), "id",
        lambda s, d, c: streams.arrivals_per_day(s, os.path.join(d, "days"), c),
    )
    sql = refsql.reference_sql("streaming_arrivals_per_day")
    assert_same_rows(streams.read_arrivals(spark, os.path.join(dest, "days")), odd_dir, sql, min_rows=1)


def test_feed_ingest_restart_equals_daily_load(spark, small_dir):
    dest, again = restart_run(spark, table_path(small_dir, "feed_lines"), "received_at", streams.feed_ingest)
    expected = sorted(map(tuple, jobs.daily_feed_load(spark, small_dir).collect()))
    assert sorted(map(tuple, streams.read_feed_ingest(spark, dest).collect())) == expected
    again()
    assert sorted(map(tuple, streams.read_feed_ingest(spark, dest).collect())) == expected
    assert expected


def test_table_stream_reads_the_table_file(spark, small_dir):
    rows = jobs.streaming_late_orders(spark, small_dir)
    assert_same_rows(rows, small_dir, refsql.reference_sql("streaming_late_orders"), min_rows=1)


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    for name in ("shop_orders", "bookings", "order_lines", "feed_lines"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.streaming_late_orders, jobs.streaming_arrivals_per_day, jobs.streaming_daily_revenue, jobs.feed_stream_ingest):
        one_file = sorted(map(str, job(spark, small_dir).collect()))
        assert one_file and sorted(map(str, job(spark, str(tmp_path)).collect())) == one_file
