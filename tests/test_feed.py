"""Feed files: parsing, conformance, the daily load, audit and merges.

The Spark jobs are compared with a plain-Python reading of the same rules (the csv
module for splitting, explicit checks for types) over the small table folders, and
with hand-made files holding the awkward cases.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import os
import re
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from shopstay import jobs
from shopstay.plans import feed_jobs, loading
from shopstay.sources import feed as fd

INT_RANGE = {"int": 2**31, "bigint": 2**63}


def py_fields(line: str) -> list[str]:
    row = next(csv.reader([line], skipinitialspace=True))
    return [f.replace('"', "").strip(" ") for f in row]


def py_type_ok(v: str, kind: str) -> bool:
    if kind in INT_RANGE:
        return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -INT_RANGE[kind] <= int(v) < INT_RANGE[kind]
    if kind == "decimal":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
            return False
        q = decimal.Decimal(v).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)
        return abs(q) < decimal.Decimal(10) ** 15
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
        except ValueError:
            return False
        return True
    if kind == "boolean":
        return v.lower() in ("true", "false", "yes", "no", "y", "n", "t", "f", "1", "0")
    if kind == "double":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return False
        return abs(float(v)) != float("inf")
    return True


def py_typed(v, kind):
    if v is None or not py_type_ok(v, kind):
        return None
    if kind in INT_RANGE:
        return int(v)
    if kind == "decimal":
        return decimal.Decimal(v).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)
    if kind == "date":
        return dt.date.fromisoformat(v)
    if kind == "boolean":
        return v.lower() in ("true", "yes", "y", "t", "1")
    if kind == "double":
        return float(v)
    return v


def py_data_lines(rows, sources):
    """(row, fields, header_count) of data lines of the latest copy of each file of ``sources``."""
    latest = {}
    for r in rows:
        if r["file_name"].split("/")[0] in sources:
            latest[r["file_name"]] = max(latest.get(r["file_name"], r["received_at"]), r["received_at"])
    counted = [r for r in rows if r["file_name"] in latest and r["received_at"] == latest[r["file_name"]]]
    headers = {r["file_name"]: len(py_fields(r["line"])) for r in counted if r["line_no"] == 1}
    out = []
    for r in counted:
        if r["line_no"] > 1 and r["line"].strip(" ") != "":
            out.append((r, py_fields(r["line"]), headers.get(r["file_name"])))
    return out


def py_failure(source, fields, header_count):
    cols = fd.RETAIL_SOURCES[source]
    if len(fields) != header_count:
        return (None, "field_count")
    key = fields[0] if fields and fields[0] != "" else None
    if key is None or not py_type_ok(key, "bigint"):
        return (cols[0][0], "bad_key")
    for i, (name, kind, limit) in enumerate(cols):
        v = fields[i] if i < len(fields) and fields[i] != "" else None
        if v is None:
            continue
        if kind == "string":
            if len(v) > limit:
                return (name, "too_long")
        elif not py_type_ok(v, kind):
            return (name, "bad_type")
    return None


def feed_rows(folder):
    return pq.read_table(os.path.join(folder, "feed_lines.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_rejects_match_plain_python(spark, folder):
    expected = set()
    for r, fields, hc in py_data_lines(feed_rows(folder), set(fd.RETAIL_SOURCES)):
        f = py_failure(r["file_name"].split("/")[0], fields, hc)
        if f:
            expected.add((r["file_name"], r["line_no"], r["run_date"], f[0], f[1]))
    got = {tuple(x) for x in jobs.feed_rejects(spark, folder).collect()}
    assert got == expected
    assert expected, "the tables carry malformed lines"


def test_booking_file_read_matches_plain_python(spark, folder):
    expected = []
    for r, fields, _hc in py_data_lines(feed_rows(folder), {"hotels"}):
        vals = []
        for i, (_name, kind) in enumerate(fd.HOTEL_COLUMNS):
            v = fields[i] if i < len(fields) and fields[i] != "" else None
            vals.append(py_typed(v, kind))
        expected.append((r["file_name"], r["line_no"], *vals))
    got = [tuple(x) for x in jobs.booking_file_read(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_booking_file_rejects_match_plain_python(spark, folder):
    expected = set()
    for r, fields, hc in py_data_lines(feed_rows(folder), {"hotels"}):
        failure = None
        if len(fields) != hc:
            failure = (None, "field_count")
        elif fields[0] == "":
            failure = ("id", "bad_key")
        else:
            for i, (name, kind) in enumerate(fd.HOTEL_COLUMNS):
                v = fields[i] if i < len(fields) else ""
                if kind != "string" and v != "" and not py_type_ok(v, kind):
                    failure = (name, "bad_type")
                    break
        if failure:
            expected.add((r["file_name"], r["line_no"], r["run_date"], *failure))
    got = {tuple(x) for x in jobs.booking_file_rejects(spark, folder).collect()}
    assert got == expected and expected


def test_daily_load_and_audit_match_plain_python(spark, folder):
    loaded, audit = set(), {}
    lines = py_data_lines(feed_rows(folder), set(fd.RETAIL_SOURCES))
    for r, fields, hc in lines:
        source = r["file_name"].split("/")[0]
        bad = py_failure(source, fields, hc)
        a = audit.setdefault(r["file_name"], [r["run_date"], source, 0, 0, 0, r["received_at"]])
        a[2] += 1
        if bad:
            a[4] += 1
        else:
            a[3] += 1
            loaded.add((r["run_date"], source, r["file_name"], r["line_no"], int(fields[0])))
    got = {tuple(x) for x in jobs.daily_feed_load(spark, folder).collect()}
    assert got == loaded
    copies, latest = {}, {}
    for r in feed_rows(folder):
        if r["file_name"].split("/")[0] in fd.RETAIL_SOURCES:
            copies.setdefault(r["file_name"], set()).add(r["received_at"])
            latest[r["file_name"]] = max(latest.get(r["file_name"], r["received_at"]), r["received_at"])
    for r in feed_rows(folder):
        f = r["file_name"]
        if f in latest and f not in audit and r["received_at"] == latest[f]:
            audit[f] = [r["run_date"], f.split("/")[0], 0, 0, 0, latest[f]]
    expected_audit = {(f, *a, len(copies[f])) for f, a in audit.items()}
    got_audit = {tuple(x) for x in jobs.daily_load_audit(spark, folder).collect()}
    assert got_audit == expected_audit


def _latest_valid(folder, source):
    best = {}
    for r, fields, hc in py_data_lines(feed_rows(folder), {source}):
        if py_failure(source, fields, hc):
            continue
        cols = fd.RETAIL_SOURCES[source]
        vals = [py_typed(fields[i] if fields[i] != "" else None, kind) for i, (_n, kind, _l) in enumerate(cols)]
        order = (r["run_date"], r["received_at"], r["line_no"])
        if vals[0] not in best or order > best[vals[0]][0]:
            best[vals[0]] = (order, vals, r["received_at"])
    return best


def test_shopper_upsert_matches_plain_python(spark, folder):
    base = {r["customer_id"]: tuple(r.values()) for r in pq.read_table(os.path.join(folder, "shoppers.parquet")).to_pylist()}
    for key, (_order, vals, _recv) in _latest_valid(folder, "customer").items():
        base[key] = tuple(vals)
    got = [tuple(x) for x in jobs.shopper_upsert(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(base.values(), key=repr)


def test_product_upsert_matches_plain_python(spark, folder):
    base = {r["product_id"]: tuple(r.values()) for r in pq.read_table(os.path.join(folder, "products.parquet")).to_pylist()}
    changed = _latest_valid(folder, "product")
    assert changed
    for key, (_order, vals, _recv) in changed.items():
        base[key] = tuple(vals)
    got = [tuple(x) for x in jobs.product_upsert(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(base.values(), key=repr)


def test_order_upsert_matches_plain_python(spark, folder):
    rows = pq.read_table(os.path.join(folder, "shop_orders.parquet")).to_pylist()
    base = {}
    for r in rows:
        t = tuple(r.values())
        k = (r["loaded_at"], r["customer_id"], r["order_date"], r["online_order"], r["order_status"])
        cur = base.get(r["order_id"])
        if cur is None or _none_low(k) > _none_low(cur[0]):
            base[r["order_id"]] = (k, t)
    merged = {k: v[1] for k, v in base.items()}
    for key, (_order, vals, recv) in _latest_valid(folder, "orders").items():
        merged[key] = (*vals, recv)
    got = [tuple(x) for x in jobs.order_upsert(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(merged.values(), key=repr)


def _none_low(t):
    return tuple((v is not None, v) for v in t)


def test_shopper_state_as_of_ignores_later_dates(spark, small_dir):
    d = dt.date(2019, 1, 7)
    state = jobs.shopper_state_as_of(spark, small_dir)
    assert {r[0] for r in state.select("as_of").distinct().collect()} == {d}
    rows = [r for r in feed_rows(small_dir) if r["run_date"] <= d]
    folder = tempfile.mkdtemp(prefix="feed-upto-")
    import pyarrow as pa

    schema = pq.read_schema(os.path.join(small_dir, "feed_lines.parquet"))
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "feed_lines.parquet"))
    for name in ("shoppers", "products", "shop_orders", "order_lines", "bookings"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    only_early = jobs.shopper_upsert(spark, folder)
    assert sorted(map(tuple, state.drop("as_of").collect()), key=repr) == sorted(
        map(tuple, only_early.collect()), key=repr
    )


# --- hand-made files ---------------------------------------------------------

# Made-up feed lines for the test; names, ids and values are invented.
HAND_LINES = [
    ("customer/20190101/s1.csv", 1, "2019-01-01", "2019-01-02 01:00:00",
     "customer_id,first_name,last_name,gender,DOB,job_title,job_industry_category,wealth_segment,"
     "deceased_indicator,owns_car,address,postcode,state,country,property_valuation"),
    ("customer/20190101/s1.csv", 2, "2019-01-01", "2019-01-02 01:00:00",
     '1,Ann,Lee,F,1980-02-29,Lead Analyst,IT,Mass Customer,N,Yes,"Unit 7, 1 Pine Rd",2000,NR,Norland,"1,200"'),
    ("customer/20190101/s1.csv", 3, "2019-01-01", "2019-01-02 01:00:00",
     "2,Bo,Kim,Female,1981-01-01,,IT,Mass Customer,N,no,2 Oak St,2001,NR,Norland,3"),
    ("customer/20190101/s1.csv", 4, "2019-01-01", "2019-01-02 01:00:00",
     "C3,Cy,Ng,M,1982-01-01,,IT,Mass Customer,N,no,3 Elm St,2002,NR,Norland,4"),
    ("customer/20190101/s1.csv", 5, "2019-01-01", "2019-01-02 01:00:00",
     "4,Di,Oh,M,31/01/1983,,IT,Mass Customer,N,no,4 Ash St,2003,NR,Norland,5"),
    ("customer/20190101/s1.csv", 6, "2019-01-01", "2019-01-02 01:00:00", "5,Ed,Yu,M,1984-04-31"),
    ("customer/20190101/s1.csv", 7, "2019-01-01", "2019-01-02 01:00:00", "   "),
    ("customer/20190101/s1.csv", 8, "2019-01-01", "2019-01-02 01:00:00",
     "6,Flo,Ray,U,1985-05-05,,Health,Affluent Customer,Y,TRUE,6 Fir St,2004,NR,Norland,6.5  "),
    # The same file sent again later with one line changed: only this copy counts.
    ("customer/20190102/s1.csv", 1, "2019-01-02", "2019-01-03 01:00:00",
     "customer_id,first_name,last_name,gender,DOB,job_title,job_industry_category,wealth_segment,"
     "deceased_indicator,owns_car,address,postcode,state,country,property_valuation"),
    ("customer/20190102/s1.csv", 2, "2019-01-02", "2019-01-03 01:00:00",
     "1,Ann,Lee,F,1980-02-29,Lead Analyst,IT,Mass Customer,N,Yes,old,2000,NR,Norland,1"),
    ("customer/20190102/s1.csv", 1, "2019-01-02", "2019-01-03 09:00:00",
     "customer_id,first_name,last_name,gender,DOB,job_title,job_industry_category,wealth_segment,"
     "deceased_indicator,owns_car,address,postcode,state,country,property_valuation"),
    ("customer/20190102/s1.csv", 2, "2019-01-02", "2019-01-03 09:00:00",
     "1,Ann,Lee,F,1980-02-29,Lead Analyst,IT,Mass Customer,N,Yes,new,2000,NR,Norland,2"),
]


@pytest.fixture(scope="module")
def hand_feed(spark):
    rows = [
        (f, n, dt.date.fromisoformat(d), dt.datetime.fromisoformat(r), line) for f, n, d, r, line in HAND_LINES
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, run_date date, received_at timestamp_ntz, line string")


def test_audit_lists_a_file_with_only_a_header(spark):
    rows = [("orders/20190101/s9.csv", 1, dt.date(2019, 1, 1), dt.datetime(2019, 1, 2, 1), "order_id,customer_id,"
             "order_date,online_order,order_status")]
    one = spark.createDataFrame(rows, "file_name string, line_no int, run_date date, received_at timestamp_ntz, line string")
    got = [tuple(r) for r in loading.load_audit(one).collect()]
    assert got == [("orders/20190101/s9.csv", dt.date(2019, 1, 1), "orders", 0, 0, 0, dt.datetime(2019, 1, 2, 1), 1)]


def test_hand_made_rejects(hand_feed):
    got = {(r.line_no, r.column_name, r.reason) for r in fd.rejects(hand_feed).collect()}
    assert got == {
        (2, "property_valuation", "bad_type"),  # thousands separator
        (3, "gender", "too_long"),
        (4, "customer_id", "bad_key"),
        (5, "DOB", "bad_type"),
        (6, None, "field_count"),
    }


def test_hand_made_load_is_rerunnable(spark, hand_feed):
    dest = tempfile.mkdtemp(prefix="load-")
    loading.load_feed(hand_feed, dest)
    first = sorted(map(tuple, loading.loaded_lines(spark, dest).collect()))
    loading.load_run_date(hand_feed, dest, "2019-01-02")
    loading.load_run_date(hand_feed, dest, "2019-01-02")
    again = sorted(map(tuple, loading.loaded_lines(spark, dest).collect()))
    assert first == again
    assert [(r[0].isoformat(), r[3]) for r in first] == [("2019-01-01", 8), ("2019-01-02", 2)]
    typed = loading.read_snapshot(spark, dest, "customer").where("run_date = '2019-01-01'").collect()[0]
    assert typed.owns_car is True and typed.property_valuation == decimal.Decimal("6.500")
    state = feed_jobs.shopper_upsert(
        spark, spark.createDataFrame([], loading.read_snapshot(spark, dest, "customer").select(
            *[c for c in fd.table_columns("customer")]).schema), hand_feed, tempfile.mkdtemp(prefix="merge-")
    )
    by_id = {r.customer_id: r for r in state.collect()}
    assert by_id[1].address == "new" and by_id[1].property_valuation == decimal.Decimal("2.000")
    assert set(by_id) == {1, 6}


FEED_DDL = "file_name string, line_no int, run_date date, received_at timestamp_ntz, line string"


def _copy(day, hour, *lines):
    """A customer file made up for the test: a header and these lines, received at this hour."""
    header = "customer_id,first_name,last_name,gender,DOB,job_title,job_industry_category,wealth_segment,deceased_indicator,owns_car,address,postcode,state,country,property_valuation"
    when = dt.datetime(2019, 1, day, hour)
    return [(f"customer/2019010{day}/S1.csv", k + 1, dt.date(2019, 1, day), when, line) for k, line in enumerate([header, *lines])]


def test_a_reload_replaces_rows_and_rejects_of_its_date(spark, tmp_path):
    good, bad = "7,Ann,Lee,F,1990-01-01,,,,N,Yes,1 Road,2000,NSW,Australia,5", "x7,Ann,Lee,F,1990-01-01,,,,N,Yes,1 Road,2000,NSW,Australia,5"
    dest = str(tmp_path / "load")

    def load(rows):
        loading.load_feed(spark.createDataFrame(rows, FEED_DDL), dest)
        return [sorted((r.run_date.day, r.line_no) for r in f(spark, dest).collect()) for f in (loading.loaded_lines, loading.read_rejects)]

    assert load(_copy(1, 5, good, bad) + _copy(2, 5, good)) == [[(1, 2), (2, 2)], [(1, 3)]]
    assert load(_copy(1, 5, good, bad) + _copy(1, 6, good, good)) == [[(1, 2), (1, 3), (2, 2)], []]
    assert load(_copy(1, 7, bad)) == [[(2, 2)], [(1, 2)]]


def test_a_load_that_stops_half_way_changes_nothing(spark, tmp_path, monkeypatch):
    good = "7,Ann,Lee,F,1990-01-01,,,,N,Yes,1 Road,2000,NSW,Australia,5"
    dest = str(tmp_path / "load")
    loading.load_feed(spark.createDataFrame(_copy(1, 5, good), FEED_DDL), dest)
    write = loading._append_load

    def stop(df, dest, source, *rest):
        if source == "orders":
            raise RuntimeError("stopped")
        write(df, dest, source, *rest)

    monkeypatch.setattr(loading, "_append_load", stop)
    with pytest.raises(RuntimeError):
        loading.load_feed(spark.createDataFrame(_copy(1, 6, good, good), FEED_DDL), dest)
    assert loading.loaded_lines(spark, dest).count() == 1


def test_merges_and_audit_accept_a_feed_without_their_source(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    for kind, job in (("hotels", jobs.booking_upsert), ("", jobs.daily_load_audit)):
        folder = tmp_path / f"without-{kind}"
        feed.where(f"file_name {'NOT ' if kind else ''}LIKE 'hotels/%'").write.parquet(str(folder / "feed_lines.parquet"))
        shutil.copy(f"{small_dir}/bookings.parquet", folder / "bookings.parquet")
        got = job(spark, str(folder)).count()
        assert got == (spark.read.parquet(f"{small_dir}/bookings.parquet").distinct().count() if kind else 0)
