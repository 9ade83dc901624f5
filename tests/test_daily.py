"""The daily job and the stored normalised schema."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopstay import cli, jobs
from shopstay.operators.quality import key_violations, orphans
from shopstay.plans import loading
from shopstay.plans.daily import merge_date
from shopstay.plans.normalize import store_normalized


def test_merging_date_by_date_equals_merging_at_once(spark, tmp_path):
    base = spark.createDataFrame([(1, "first"), (2, "first")], "id int, value string")
    # made-up changes: day, line, id, value
    rows = [(1, 2, 1, "day 1"), (1, 3, 3, "day 1"), (2, 2, 2, "day 2"), (2, 3, 3, "day 2"), (3, 2, 3, "day 3")]
    log = spark.createDataFrame(
        [(dt.date(2019, 1, d), dt.datetime(2019, 1, d, 9), n, key, value) for d, n, key, value in rows],
        "run_date date, received_at timestamp_ntz, line_no int, id int, value string",
    ).coalesce(1)
    dest, loaded = str(tmp_path / "things"), []
    for day in (1, 3, 2):  # the second day arrives late
        loaded.append(dt.date(2019, 1, day))
        merge_date(spark, base, log.where(F.col("run_date").isin(*loaded)), "id", dest, loaded[-1])
    for day in sorted(loaded):
        stored = loading.read_as_of(spark, dest, day).drop("as_of")
        assert sorted(stored.collect()) == sorted(loading.state_as_of(base, log, "id", day).collect())


def test_command_line_loads_and_merges_one_run_date(spark, small_dir, tmp_path):
    folder, dest = tmp_path / "tables", str(tmp_path / "daily")
    folder.mkdir()
    for name in ("shoppers", "products", "shop_orders", "order_lines", "bookings"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    feed = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    feed.where("run_date = '2019-01-03'").coalesce(1).write.parquet(str(folder / "feed_lines.parquet"))
    assert cli.main(["load_and_merge", str(folder), dest, "--run-date", "2019-01-03"]) == 0
    for table, job in (("shop_orders", jobs.order_upsert), ("bookings", jobs.booking_upsert)):
        stored = loading.read_as_of(spark, f"{dest}/{table}", "2019-01-03").drop("as_of")
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, job(spark, str(folder)).collect()), key=repr), table


def test_command_line_asks_for_the_run_date(tmp_path):
    for wrong in (["load_and_merge", "tables", "out"], ["order_totals", "tables", "out", "--run-date", "2019-01-01"]):
        with pytest.raises(SystemExit):
            cli.main(wrong)


def test_normalised_tables_stay_the_same_after_a_rerun(spark, small_dir, tmp_path):
    def rows():
        names = store_normalized(spark, small_dir, str(tmp_path / "normalised"), prefix="n_")
        return {name: sorted(map(tuple, spark.table(name).collect()), key=repr) for name in names}

    first = rows()
    assert list(first) == ["n_place", "n_customer", "n_product", "n_transaction"] and all(first.values())
    assert rows() == first
    for table, key in (("n_place", "postcode"), ("n_customer", "customer_id"), ("n_product", "product_id")):
        assert key_violations(spark.table(table), key, table).count() == 0
    assert orphans(spark.table("n_customer"), "postcode", spark.table("n_place"), "postcode", "customer.postcode").count() == 0
