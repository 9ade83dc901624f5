"""Typed CSV scans and table creation."""

from __future__ import annotations

import os
import tempfile

from shopstay.sources.csv_files import create_tables, read_csv, schema_of
from shopstay.sources.tables import COLUMNS

# Made-up booking file for the test: one good row, one with malformed numbers,
# one missing its last two fields.
HOTEL_CSV = """ID,n_adults,n_children,weekend_nights,week_nights,meal_plan,car_parking_space,room_type,lead_time,year,month,date,market_segment,repeated_guest,previous_cancellations,previous_bookings_not_canceled,avg_room_price,special_requests,status
INN00000000001,2,0,1,2,Breakfast,0,Studio,10,2018,2,3,Online,0,0,0,80.5,1,Not_Canceled
INN00000000002,two,0,1,2,Breakfast,0,Studio,x,2018,2,29,Offline,0,0,0,abc,1,Canceled
INN00000000003,1,0,0,1,Room Only,0,Family,5,2018,3,1,Online,0,0,0
"""


def test_read_csv_binds_by_position_and_nulls_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "hotels.csv"), "w") as fh:
        fh.write(HOTEL_CSV)
    rows = {r.id: r for r in read_csv(spark, folder, schema_of("bookings")).collect()}
    assert len(rows) == 3
    assert rows["INN00000000001"].day == 3 and rows["INN00000000001"].avg_room_price == 80.5
    bad = rows["INN00000000002"]
    assert bad.n_adults is None and bad.lead_time is None and bad.avg_room_price is None and bad.day == 29
    short = rows["INN00000000003"]
    assert short.special_requests is None and short.status is None and short.week_nights == 1


def test_create_tables_is_idempotent(spark):
    location = tempfile.mkdtemp(prefix="tables-")
    first = create_tables(spark, location, prefix="t_")
    again = create_tables(spark, location, prefix="t_")
    assert first == again
    for table in first:
        cols = [f.name for f in spark.table(table).schema.fields]
        assert cols == COLUMNS[table[2:]]
    assert str(spark.table("t_products").schema["list_price"].dataType) == "DecimalType(18,3)"


def test_declared_columns_match_declared_types(spark):
    from pyspark.sql import types as T

    from shopstay.sources.tables import TABLE_DDL

    for name, cols in COLUMNS.items():
        assert [f.name for f in T.StructType.fromDDL(TABLE_DDL[name]).fields] == cols, name


def test_reads_cast_drifted_types_back(spark, small_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from shopstay.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="drift-")
    table = pq.read_table(os.path.join(small_dir, "feed_lines.parquet"))
    table = table.set_column(1, "line_no", table["line_no"].cast(pa.int64()))
    pq.write_table(table, os.path.join(folder, "feed_lines.parquet"))
    assert dict(read_table(spark, folder, "feed_lines").dtypes)["line_no"] == "int"


def test_command_line_runs_a_job(spark, small_dir):
    from shopstay import cli

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert "monthly_revenue_by_industry" in cli.job_names() and "_bookings" not in cli.job_names()
    assert cli.main(["customers_by_industry", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
