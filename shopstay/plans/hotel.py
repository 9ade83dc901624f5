"""Hotel analyses over the bookings table.

Every report starts from the distinct booking rows. "Confirmed" is status
``Not_Canceled`` and "canceled" is ``Canceled``, compared exactly. Nightly prices
are doubles in the source; they are read into decimals at their printed value so
sums, means and shares are exact and round half up from the exact value.

Several reports have two readings: the question as asked, and the figures the
hotel's first analysis actually produced. Defaults follow the question; arguments
give the first-analysis figures, so both stay comparable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstay.functions.dates import as_date_literal, date_from_parts
from shopstay.functions.numbers import percent, ratio_sort_keys, round_ratio
from shopstay.operators.ranking import top_k
from shopstay.operators.shares import with_total

CONFIRMED = "Not_Canceled"
CANCELED = "Canceled"
PRICE = "decimal(24,6)"
PRICE_SCALE = 6
SEGMENTS = ("Corporate", "Direct", "Groups", "Offline", "Online")


def distinct_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.dropDuplicates()


def nights() -> Column:
    return F.col("weekend_nights") + F.col("week_nights")


def price() -> Column:
    """The nightly price as an exact decimal of its printed value."""
    return F.col("avg_room_price").cast(PRICE)


def stay_revenue() -> Column:
    return (price() * nights()).cast(PRICE)


def guests() -> Column:
    return F.coalesce(F.col("n_adults"), F.lit(0)) + F.coalesce(F.col("n_children"), F.lit(0))


def arrival_date() -> Column:
    return date_from_parts("year", "month", "day")


def _with_status(df: DataFrame, status: str | None) -> DataFrame:
    return df if status is None else df.where(F.col("status") == F.lit(status))


def _year_month_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


# --- monthly means ------------------------------------------------------------

def monthly_mean_nights(bookings: DataFrame, status: str | None = CONFIRMED) -> DataFrame:
    """Mean nights per booking by arrival (year, month), 1 decimal; ``status=None`` takes all."""
    b = _with_status(distinct_bookings(bookings), status)
    out = b.groupBy("year", "month").agg(F.sum(nights()).alias("s"), F.count(nights()).alias("n"))
    return _year_month_order(
        out.select("year", "month", round_ratio("s", "n", 1).alias("mean_booked_nights"))
    )


def monthly_mean_lead_time(bookings: DataFrame, status: str | None = CONFIRMED) -> DataFrame:
    """Mean lead_time by arrival (year, month), 2 decimals; null when no lead time is known."""
    b = _with_status(distinct_bookings(bookings), status)
    out = b.groupBy("year", "month").agg(F.sum("lead_time").alias("s"), F.count("lead_time").alias("n"))
    return _year_month_order(
        out.select("year", "month", round_ratio("s", "n", 2).alias("mean_lead_time_days"))
    )


# --- cancellation reports -------------------------------------------------------

def top_months_by_share(bookings: DataFrame, year: int = 2018, status: str = CANCELED, base: str = "month",
                        k: int = 3) -> DataFrame:
    """The k months of ``year`` ranked by bookings of ``status``.

    ``base='month'`` ranks by the unrounded share of the month's own bookings (the
    cancellation rate), compared exactly. ``base='all'`` ranks by the count and divides by every booking
    of every year, as the first analysis did. Ties go to the smaller month.
    """
    b = distinct_bookings(bookings)
    of_year = b.where(F.col("year") == F.lit(year))
    is_status = F.col("status") == F.lit(status)
    if base == "month":
        monthly = of_year.groupBy("month").agg(
            F.count_if(is_status).alias("bookings"), F.count(F.lit(1)).alias("total")
        )
        share_keys = [key.desc() for key in ratio_sort_keys("bookings", "total")]
        ranked = top_k(monthly, [*share_keys, F.col("month").asc()], k)
        return ranked.select("month", "bookings", percent("bookings", "total", 2).alias("share_pct"))
    if base == "all":
        monthly = of_year.where(is_status).groupBy("month").agg(F.count(F.lit(1)).alias("bookings"))
        ranked = top_k(monthly, [F.col("bookings").desc(), F.col("month").asc()], k)
        total = b.agg(F.count(F.lit(1)).alias("total"))
        return with_total(ranked, total).select(
            "month", "bookings", percent("bookings", "total", 2).alias("share_pct")
        ).orderBy(F.col("bookings").desc(), "month")
    raise ValueError(f"base must be 'month' or 'all', not {base!r}")


def monthly_cancellation_rate(bookings: DataFrame) -> DataFrame:
    """Bookings, cancellations and cancellation rate per arrival (year, month)."""
    out = distinct_bookings(bookings).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == F.lit(CANCELED)).alias("canceled")
    )
    return _year_month_order(out.withColumn("cancel_rate_pct", percent("canceled", "bookings", 2)))


# Lead-time bands, both ends included: (label, lowest, highest); the last is open.
LEAD_BANDS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181+", 181, None))


def lead_band(col: str = "lead_time") -> Column:
    lt = F.col(col)
    expr = None
    for label, low, high in LEAD_BANDS:
        cond = lt >= low if high is None else lt.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cancellation_by_lead_band(bookings: DataFrame) -> DataFrame:
    """Bookings, cancellations and cancellation rate per lead-time band."""
    out = distinct_bookings(bookings).groupBy(lead_band().alias("lead_band")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == F.lit(CANCELED)).alias("canceled")
    )
    return out.withColumn("cancel_rate_pct", percent("canceled", "bookings", 2))


# --- revenue --------------------------------------------------------------------

def segment_revenue(bookings: DataFrame, segments: Sequence[str] = SEGMENTS, status: str | None = CONFIRMED,
                    revenue: str = "stay", agg: str = "avg", wide: bool = True) -> DataFrame:
    """Monthly revenue per market segment, 2 decimals.

    Defaults: mean stay revenue of confirmed bookings, one column per segment in
    ``segments`` (null where a month has none). ``status='Canceled', revenue='rate',
    agg='sum', wide=False`` gives the first analysis's long table of summed nightly prices.
    """
    b = _with_status(distinct_bookings(bookings), status)
    value = stay_revenue() if revenue == "stay" else price()
    if wide:
        picked = b.where(F.col("market_segment").isin(*segments))
        pivoted = picked.groupBy("year", "month").pivot("market_segment", list(segments)).agg(
            F.sum(value).alias("s"), F.count(value).alias("c")
        )
        cols = []
        for seg in segments:
            s, c = F.col(f"`{seg}_s`"), F.col(f"`{seg}_c`")
            if agg == "avg":
                cols.append(round_ratio(s, c, 2, scale=PRICE_SCALE).alias(seg))
            else:
                cols.append(F.round(s, 2).cast("double").alias(seg))
        return _year_month_order(pivoted.select("year", "month", *cols))
    grouped = b.groupBy("year", "month", "market_segment").agg(F.sum(value).alias("s"), F.count(value).alias("c"))
    if agg == "avg":
        out = round_ratio("s", "c", 2, scale=PRICE_SCALE)
    else:
        out = F.round("s", 2).cast("double")
    return grouped.select("year", "month", "market_segment", out.alias("total_reward")).orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), F.col("market_segment").asc_nulls_last()
    )


def top_guests(bookings: DataFrame, k: int = 5, repeat_only: bool = True, revenue: str = "stay") -> DataFrame:
    """The k confirmed booking ids with the most revenue and their share of the total, 5 decimals.

    Defaults: repeat guests only, stay revenue. ``repeat_only=False, revenue='rate'``
    ranks every confirmed booking by its nightly price, as the first analysis did.
    """
    b = distinct_bookings(bookings).where(F.col("status") == F.lit(CONFIRMED))
    if repeat_only:
        b = b.where(F.col("repeated_guest") == F.lit(1))
    value = stay_revenue() if revenue == "stay" else price()
    per_id = b.groupBy("id").agg(F.sum(value).alias("rev")).where(F.col("rev").isNotNull())
    ranked = top_k(per_id, [F.col("rev").desc(), F.col("id").asc()], k)
    total = b.agg(F.sum(value).alias("total"))
    return with_total(ranked, total).select(
        "id",
        F.col("rev").cast("double").alias("revenue"),
        percent("rev", "total", 5, scale=PRICE_SCALE).alias("share_pct"),
    ).orderBy(F.col("revenue").desc(), "id")


def monthly_room_revenue(bookings: DataFrame) -> DataFrame:
    """Confirmed room nights, stay revenue and average daily rate per arrival month."""
    b = distinct_bookings(bookings).where(
        (F.col("status") == F.lit(CONFIRMED)) & arrival_date().isNotNull()
    )
    priced_nights = F.when(F.col("avg_room_price").isNotNull(), nights())
    out = b.groupBy("year", "month").agg(
        F.sum(nights()).cast("bigint").alias("room_nights"),
        F.sum(stay_revenue()).alias("rev"),
        F.sum(priced_nights).alias("priced_nights"),
    )
    return _year_month_order(
        out.select(
            "year", "month", "room_nights",
            F.col("rev").cast("double").alias("stay_revenue"),
            round_ratio("rev", "priced_nights", 2, scale=PRICE_SCALE).alias("avg_daily_rate"),
        )
    )


# --- occupancy ------------------------------------------------------------------

def _stays(bookings: DataFrame) -> DataFrame:
    """Confirmed stays with a real arrival date and at least one night."""
    return (
        distinct_bookings(bookings)
        .where(F.col("status") == F.lit(CONFIRMED))
        .select("room_type", arrival_date().alias("arrival"), nights().alias("n"), guests().alias("g"))
        .where(F.col("arrival").isNotNull() & (F.col("n") > 0))
    )


def _occupancy_deltas(stays: DataFrame, start, end, keys: Sequence[str]) -> DataFrame:
    """Change in rooms and guests per day: +1 room and +guests on the first night inside
    [start, end], and the reverse on checkout day when that falls inside the range.

    Two rows per stay instead of one per night, so long stays cost nothing extra.
    """
    s, e = as_date_literal(start), as_date_literal(end)
    first = F.greatest(F.col("arrival"), s)
    checkout = F.date_add(F.col("arrival"), F.col("n"))
    inside = stays.where((first <= e) & (checkout > s))
    enter = inside.select(*keys, first.alias("day"), F.lit(1).alias("dr"), F.col("g").alias("dg"))
    leave = inside.where(checkout <= e).select(
        *keys, checkout.alias("day"), F.lit(-1).alias("dr"), (-F.col("g")).alias("dg")
    )
    return enter.unionByName(leave).groupBy(*keys, "day").agg(F.sum("dr").alias("dr"), F.sum("dg").alias("dg"))


def daily_occupancy(bookings: DataFrame, start="2017-01-01", end="2018-12-31", capacity: int = 400) -> DataFrame:
    """Guests in the hotel on every day of [start, end], zero days included, and percent of capacity.

    A stay occupies its arrival day up to the day before checkout. The per-day running
    total is a window over the calendar of the period: one row per day, however many
    bookings there are.
    """
    deltas = _occupancy_deltas(_stays(bookings), start, end, [])
    days = F.sequence(as_date_literal(start), as_date_literal(end))
    calendar = bookings.sparkSession.range(1).select(F.explode(days).alias("calendar_dt"))
    running = Window.orderBy("calendar_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(deltas, calendar["calendar_dt"] == deltas["day"], "left")
    out = filled.select(
        "calendar_dt", F.sum(F.coalesce(F.col("dg"), F.lit(0))).over(running).cast("bigint").alias("total_guests")
    )
    return out.withColumn("load_rate_pct", percent("total_guests", F.lit(capacity), 1)).orderBy(
        F.col("calendar_dt").desc()
    )


def room_type_occupancy(bookings: DataFrame, start="2017-01-01", end="2018-12-31") -> DataFrame:
    """Rooms occupied and guests in house per day of [start, end] and confirmed room type."""
    stays = _stays(bookings)
    deltas = _occupancy_deltas(stays, start, end, ["room_type"])
    types = distinct_bookings(bookings).where(F.col("status") == F.lit(CONFIRMED)).select("room_type").distinct()
    grid = types.select(
        "room_type", F.explode(F.sequence(as_date_literal(start), as_date_literal(end))).alias("calendar_dt")
    )
    joined = grid.join(
        deltas,
        grid["room_type"].eqNullSafe(deltas["room_type"]) & (grid["calendar_dt"] == deltas["day"]),
        "left",
    )
    running = (
        Window.partitionBy(grid["room_type"]).orderBy("calendar_dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        "calendar_dt",
        grid["room_type"].alias("room_type"),
        F.sum(F.coalesce(F.col("dr"), F.lit(0))).over(running).cast("bigint").alias("occupied_rooms"),
        F.sum(F.coalesce(F.col("dg"), F.lit(0))).over(running).cast("bigint").alias("guests"),
    )


# Days before a stay at which bookings on the books are counted.
DAYS_BEFORE = (0, 7, 14, 30, 60, 90)


def rooms_on_the_books(bookings: DataFrame, start="2017-01-01", end="2018-12-31",
                       days_before=DAYS_BEFORE) -> DataFrame:
    """Per day of [start, end] and lead ``t``: confirmed stays occupying that day that were
    already booked ``t`` days before it (booking date = arrival - lead_time), with their guests.

    The pickup curve of each night: how its occupancy built up as the stay approached.
    Per lead, a stay counts on the days from max(arrival, booking date + t) to the day before
    checkout, written as two change rows and summed along the calendar, as for occupancy.
    Bookings without a lead time are left out.
    """
    stays = (
        distinct_bookings(bookings)
        .where((F.col("status") == F.lit(CONFIRMED)) & F.col("lead_time").isNotNull())
        .select(arrival_date().alias("a"), nights().alias("nights"), guests().alias("g"), "lead_time")
        .where(F.col("a").isNotNull() & (F.col("nights") > 0))
        .select(
            "g",
            F.col("a"),
            F.date_add("a", F.col("nights")).alias("checkout"),
            F.date_sub("a", F.col("lead_time")).alias("booked"),
        )
    )
    leads = F.explode(F.array(*[F.lit(int(t)) for t in days_before])).alias("days_before")
    first = F.greatest(F.col("a"), F.date_add("booked", F.col("days_before")))
    per_lead = stays.select("g", "checkout", "booked", "a", leads).select(
        "days_before", "g", first.alias("arrival"), F.datediff("checkout", first).alias("n")
    )
    deltas = _occupancy_deltas(per_lead.where(F.col("n") > 0), start, end, ["days_before"])
    calendar_days = F.explode(F.sequence(as_date_literal(start), as_date_literal(end))).alias("calendar_dt")
    grid = bookings.sparkSession.range(1).select(leads).select("days_before", calendar_days)
    joined = grid.join(
        deltas, (grid["days_before"] == deltas["days_before"]) & (grid["calendar_dt"] == deltas["day"]), "left"
    )
    running = (
        Window.partitionBy(grid["days_before"]).orderBy("calendar_dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        "calendar_dt", grid["days_before"].alias("days_before"),
        F.sum(F.coalesce(F.col("dr"), F.lit(0))).over(running).cast("bigint").alias("rooms"),
        F.sum(F.coalesce(F.col("dg"), F.lit(0))).over(running).cast("bigint").alias("guests"),
    )


def daily_arrival_load(bookings: DataFrame, capacity: int = 400) -> DataFrame:
    """Bookings per arrival (year, month, day), any status, as percent of capacity; latest first."""
    out = distinct_bookings(bookings).groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("total_guests"))
    return out.withColumn("load_rate_pct", percent("total_guests", F.lit(capacity), 1)).orderBy(
        F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last(), F.col("day").desc_nulls_last()
    )


# --- data checks ------------------------------------------------------------------

def impossible_arrival_dates(bookings: DataFrame) -> DataFrame:
    """Distinct (id, year, month, day) whose parts are null or no real calendar date."""
    return bookings.where(arrival_date().isNull()).select("id", "year", "month", "day").distinct()


def booking_duplicates(bookings: DataFrame) -> DataFrame:
    """Ids on two or more rows: how many rows and how many distinct versions."""
    versions = bookings.groupBy(*bookings.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def approx_median_lead_time_by_segment(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median lead_time per market segment (rank error about 1/accuracy)."""
    return distinct_bookings(bookings).groupBy("market_segment").agg(
        F.percentile_approx("lead_time", 0.5, accuracy).cast("int").alias("approx_median_lead_time")
    )
