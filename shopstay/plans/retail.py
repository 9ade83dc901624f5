"""Retail analyses over shoppers, products, orders and order lines.

Every function takes DataFrames and returns a lazy DataFrame. The standard
thresholds of each report are default arguments. Joins to shoppers and products
happen after the facts have been folded to customer or product grain, so a
customer that places a third of all orders, or a product on a tenth of all lines,
contributes a handful of pre-aggregated rows rather than a skewed join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstay.functions.dates import as_date_literal, completed_age, calendar
from shopstay.functions.numbers import percent
from shopstay.operators.ranking import extremes, nth_per_group, top_k, top_k_per_group
from shopstay.operators.shares import above_group_mean, fill_days
from shopstay.plans.retail_base import (
    MONEY,
    approved,
    approved_order_totals,
    customer_revenue,
    distinct_lines,
    distinct_orders,
    line_revenue,
    order_line_totals,
)

NAMES = ["first_name", "last_name"]


# --- revenue reports -------------------------------------------------------

def monthly_revenue_by_industry(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approved line revenue per (year, month) of order_date and customer industry."""
    per_customer_month = (
        approved_order_totals(orders, lines)
        .groupBy(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            "customer_id",
        )
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer_month.join(shoppers.select("customer_id", "job_industry_category"), "customer_id")
        .groupBy("year", "month", "job_industry_category")
        .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"))
        .orderBy(
            F.col("year").asc_nulls_last(),
            F.col("month").asc_nulls_last(),
            F.col("job_industry_category").asc_nulls_last(),
        )
    )


def _units_per_product(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines).groupBy("product_id").agg(F.sum("quantity").alias("units"))


def premium_brands(products: DataFrame, lines: DataFrame, min_cost=1500, min_units=1000,
                   units: str = "qualifying") -> DataFrame:
    """Brands whose costly products sold at least ``min_units`` units, any order status.

    ``units='qualifying'`` sums only the units of products with standard_cost above
    ``min_cost``; ``units='brand'`` requires one such product and sums the units of
    all the brand's products.
    """
    per_product = _units_per_product(lines)
    costly = F.col("standard_cost") > F.lit(min_cost)
    if units == "qualifying":
        sold = per_product.join(products.where(costly).select("product_id", "brand"), "product_id")
        per_brand = sold.groupBy("brand").agg(F.sum("units").alias("units"))
        return per_brand.where(F.col("units") >= min_units).select("brand")
    if units == "brand":
        sold = products.select("product_id", "brand", costly.alias("costly")).join(
            per_product, "product_id", "left"
        )
        per_brand = sold.groupBy("brand").agg(
            F.sum("units").alias("units"), F.max(F.col("costly")).alias("has_costly")
        )
        return per_brand.where(F.col("has_costly") & (F.col("units") >= min_units)).select("brand")
    raise ValueError(f"units must be 'qualifying' or 'brand', not {units!r}")


def monthly_brand_revenue(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approved units and revenue per (year, month) of order_date and product brand."""
    months = distinct_orders(orders).where(approved()).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    per_product = (
        distinct_lines(lines)
        .join(months, "order_id")
        .groupBy("year", "month", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    return (
        per_product.join(products.select("product_id", "brand"), "product_id")
        .groupBy("year", "month", "brand")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def product_margin_report(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue, cost at sale and margin of approved lines per product line and class."""
    ok = distinct_orders(orders).where(approved()).select("order_id")
    complete = (
        F.col("quantity").isNotNull()
        & F.col("item_list_price_at_sale").isNotNull()
        & F.col("item_standard_cost_at_sale").isNotNull()
    )
    per_product = (
        distinct_lines(lines)
        .where(complete)
        .join(ok, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
            F.sum((F.col("quantity") * F.col("item_standard_cost_at_sale")).cast(MONEY)).alias("cost"),
        )
    )
    grouped = (
        per_product.join(products.select("product_id", "product_line", "product_class"), "product_id")
        .groupBy("product_line", "product_class")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("cost").cast(MONEY).alias("cost"),
        )
    )
    return grouped.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY)).withColumn(
        "margin_pct", percent("margin", "revenue", 2, scale=3)
    )


def state_wealth_revenue(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approved revenue and distinct buyers per customer state and wealth segment."""
    per_customer = (
        approved_order_totals(orders, lines).groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer.join(shoppers.select("customer_id", "state", "wealth_segment"), "customer_id")
        .groupBy("state", "wealth_segment")
        .agg(F.count("customer_id").alias("buyers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def age_band_revenue(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, as_of="2019-01-01") -> DataFrame:
    """Shoppers, buyers and approved revenue by ten-year band of completed age at ``as_of``."""
    per_customer = (
        approved_order_totals(orders, lines)
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"), F.lit(1).alias("bought"))
    )
    age = completed_age("dob", as_of_col(as_of))
    banded = shoppers.select(
        "customer_id", (F.floor(age / 10) * 10).cast("int").alias("age_band")
    ).join(per_customer, "customer_id", "left")
    return banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("bought").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def as_of_col(as_of):
    return F.current_date() if as_of is None else as_date_literal(as_of)


# --- order-grain views -----------------------------------------------------

def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order_id: the latest-loaded header plus line count, units and value.

    Rows loaded at the same instant are ordered by their values, non-null first, so
    the pick is repeatable. The header is one aggregate per order_id (no window).
    """
    header = (
        orders.groupBy("order_id")
        .agg(F.max(F.struct("loaded_at", "customer_id", "order_date", "order_status")).alias("h"))
        .select("order_id", "h.customer_id", "h.order_date", "h.order_status")
    )
    totals = order_line_totals(lines)
    return header.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "order_status",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("order_value"),
    )


def customer_revenue_summary(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every shopper's approved orders, units, revenue and first and last order date."""
    per_order = distinct_orders(orders).where(approved()).join(order_line_totals(lines), "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("approved_orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return shoppers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("approved_orders", F.lit(0)).cast("bigint").alias("approved_orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        "first_order_date",
        "last_order_date",
    )


# --- daily and monthly order counts ---------------------------------------

def daily_online_orders(orders: DataFrame, start="2017-04-01", end="2017-04-09", fill: bool = False) -> DataFrame:
    """Approved online orders and distinct buyers per order_date in [start, end].

    With ``fill=True`` every day of the range appears, zero when it has no orders.
    """
    picked = distinct_orders(orders).where(
        approved()
        & (F.col("online_order") == F.lit(True))
        & F.col("order_date").between(as_date_literal(start), as_date_literal(end))
    )
    daily = picked.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    if fill:
        days = calendar(orders.sparkSession, start, end, "order_date")
        daily = fill_days(daily, days, "order_date", {"order_count": 0, "unique_customers": 0})
    return daily.orderBy("order_date")


def online_share_by_month(orders: DataFrame) -> DataFrame:
    """Share of approved orders placed online per (year, month) of order_date."""
    picked = distinct_orders(orders).where(approved())
    monthly = picked.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("approved_orders"),
        F.count_distinct(F.when(F.col("online_order") == F.lit(True), F.col("order_id"))).alias("online_orders"),
    )
    return monthly.withColumn("online_share_pct", percent("online_orders", "approved_orders", 2))


def retail_daily_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per order_date split into Approved, Cancelled and other, with the cancel rate."""
    status = F.col("order_status")
    daily = distinct_orders(orders).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == F.lit("Approved")).alias("approved"),
        F.count_if(status == F.lit("Cancelled")).alias("cancelled"),
    )
    return daily.withColumn("other", F.col("orders") - F.col("approved") - F.col("cancelled")).withColumn(
        "cancel_rate_pct", percent("cancelled", "orders", 2)
    )


# --- customer cohorts -------------------------------------------------------

DEFAULT_COHORTS = (("IT", "Senior"), ("Financial Services", "Lead"))


def job_cohorts(shoppers: DataFrame, cohorts: Sequence[tuple[str, str]] = DEFAULT_COHORTS,
                older_than: int = 35, as_of="2019-01-01") -> DataFrame:
    """Shoppers older than ``older_than`` in any (industry, title prefix) cohort; one row per match."""
    old = completed_age("dob", as_of_col(as_of)) > older_than
    cols = ["customer_id", *NAMES, "job_title", "job_industry_category"]
    parts = [
        shoppers.where(
            old
            & (F.col("job_industry_category") == F.lit(industry))
            & F.col("job_title").startswith(prefix)
        ).select(*cols)
        for industry, prefix in cohorts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customers_by_industry(shoppers: DataFrame) -> DataFrame:
    """Shoppers per job industry, largest first; null is a group."""
    return (
        shoppers.groupBy("job_industry_category")
        .agg(F.count(F.lit(1)).alias("cust_count"))
        .orderBy(F.col("cust_count").desc(), F.col("job_industry_category").asc_nulls_last())
    )


def _customer_products(orders: DataFrame, lines: DataFrame, only_approved: bool) -> DataFrame:
    """Distinct (customer_id, product_id) pairs of order lines."""
    o = distinct_orders(orders)
    if only_approved:
        o = o.where(approved())
    pairs = distinct_lines(lines).select("order_id", "product_id").dropDuplicates()
    return pairs.join(o.select("order_id", "customer_id"), "order_id").select("customer_id", "product_id").dropDuplicates()


def exclusive_brands(products: DataFrame, lines: DataFrame, orders: DataFrame, shoppers: DataFrame,
                     bought_by: str = "Financial Services", not_by: str = "IT") -> DataFrame:
    """Non-empty brands bought by customers of ``bought_by`` and never by those of ``not_by``."""
    industry = F.col("job_industry_category")
    buyers = shoppers.where(industry.isin(bought_by, not_by)).select("customer_id", "job_industry_category")
    bought = (
        _customer_products(orders, lines, only_approved=False)
        .join(buyers, "customer_id")
        .join(products.select("product_id", "brand"), "product_id")
        .where(F.col("brand").isNotNull() & (F.col("brand") != F.lit("")))
        .groupBy("brand")
        .agg(
            F.max(industry == F.lit(bought_by)).alias("by_first"),
            F.max(industry == F.lit(not_by)).alias("by_second"),
        )
    )
    return bought.where(F.col("by_first") & ~F.col("by_second")).select("brand")


DEFAULT_BRANDS = ("Alder Cycles", "Brisk Bikes", "Corvel Cycles")


def top_online_buyers(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                      brands: Sequence[str] = DEFAULT_BRANDS, k: int = 10, measure: str = "lines") -> DataFrame:
    """Living shoppers valued above their state's mean, ranked by approved online purchases of ``brands``.

    ``measure='lines'`` counts order lines, ``'orders'`` distinct orders and ``'units'``
    the pieces bought, less those returned; null quantities count as none. The state mean covers every shopper with a state, deceased included.
    """
    candidates = above_group_mean(
        shoppers.where(F.col("deceased_indicator") == F.lit("N")),
        "state",
        "property_valuation",
        mean_of=shoppers,
    ).select("customer_id", *NAMES)
    chosen = products.where(F.col("brand").isin(*brands)).select("product_id")
    online = distinct_orders(orders).where(approved() & (F.col("online_order") == F.lit(True)))
    hits = (
        distinct_lines(lines)
        .join(chosen, "product_id", "left_semi")
        .join(online.select("order_id", "customer_id"), "order_id")
    )
    if measure == "lines":
        counted = hits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    elif measure == "orders":
        counted = hits.groupBy("customer_id").agg(F.count_distinct("order_id").alias("order_count"))
    elif measure == "units":
        counted = hits.groupBy("customer_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    else:
        raise ValueError(f"measure must be 'lines', 'orders' or 'units', not {measure!r}")
    amount = counted.columns[-1]
    ranked = candidates.join(counted, "customer_id")
    return top_k(ranked, [F.col(amount).desc(), F.col("customer_id").asc()], k).select("customer_id", *NAMES, amount)


def lapsed_customers(shoppers: DataFrame, orders: DataFrame, months: int = 12, as_of="2019-01-01") -> DataFrame:
    """Living car owners outside the mass segment with no approved online order since ``as_of`` - months."""
    since = F.add_months(as_of_col(as_of), -months)
    recent = distinct_orders(orders).where(
        approved() & (F.col("online_order") == F.lit(True)) & (F.col("order_date") >= since)
    ).select("customer_id").distinct()
    eligible = shoppers.where(
        (F.col("deceased_indicator") == F.lit("N"))
        & (F.col("owns_car") == F.lit(True))
        & F.col("wealth_segment").isNotNull()
        & (F.col("wealth_segment") != F.lit("Mass Customer"))
    )
    return eligible.join(recent, "customer_id", "left_anti").select("customer_id", *NAMES)


def top_product_buyers(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                       industry: str = "IT", line: str = "Road", top_n: int = 5, min_products: int = 2) -> DataFrame:
    """Shoppers of ``industry`` whose approved orders hold >= ``min_products`` of the line's dearest products.

    The dearest are the ``top_n`` products of the line by list_price, a null price first,
    ties to the smaller product_id. That list has at most ``top_n`` rows, so it is broadcast.
    """
    dearest = top_k(
        products.where(F.col("product_line") == F.lit(line)).select("product_id", "list_price"),
        [F.col("list_price").desc_nulls_first(), F.col("product_id").asc()],
        top_n,
    ).select("product_id")
    ok = distinct_orders(orders).where(approved()).select("order_id", "customer_id")
    held = (
        distinct_lines(lines)
        .select("order_id", "product_id")
        .join(F.broadcast(dearest), "product_id", "left_semi")
        .join(ok, "order_id")
        .groupBy("customer_id")
        .agg(F.count_distinct("product_id").alias("n_products"))
        .where(F.col("n_products") >= min_products)
    )
    return (
        shoppers.where(F.col("job_industry_category") == F.lit(industry))
        .join(held, "customer_id")
        .select("customer_id", *NAMES)
    )


def high_value_customers(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                         industries: Sequence[str] = ("IT", "Health"), start="2017-01-01", end="2017-03-01",
                         min_orders: int = 3, min_revenue=10000) -> DataFrame:
    """Shoppers of ``industries`` with >= ``min_orders`` approved orders with lines in the period
    and revenue strictly above ``min_revenue``."""
    in_range = F.col("order_date").between(as_date_literal(start), as_date_literal(end))
    per_customer = (
        approved_order_totals(orders, lines)
        .where(in_range)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("order_count"), F.sum("revenue").alias("total_revenue"))
        .where((F.col("order_count") >= min_orders) & (F.col("total_revenue") > F.lit(min_revenue)))
    )
    return (
        shoppers.where(F.col("job_industry_category").isin(*industries))
        .join(per_customer, "customer_id")
        .select(
            "customer_id", *NAMES, "job_industry_category", "order_count",
            F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        )
    )


def brand_online_orders(products: DataFrame, lines: DataFrame, orders: DataFrame, shoppers: DataFrame,
                        industry: str = "IT") -> DataFrame:
    """Distinct approved online orders of ``industry`` shoppers per brand; every brand listed, zeros included."""
    buyers = shoppers.where(F.col("job_industry_category") == F.lit(industry)).select("customer_id")
    online = (
        distinct_orders(orders)
        .where(approved() & (F.col("online_order") == F.lit(True)))
        .join(buyers, "customer_id", "left_semi")
        .select("order_id")
    )
    order_products = distinct_lines(lines).select("order_id", "product_id").join(online, "order_id", "left_semi")
    counts = (
        order_products.join(products.select("product_id", "brand"), "product_id")
        .groupBy("brand")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    brands = products.select("brand").distinct()
    return (
        brands.join(counts, brands["brand"].eqNullSafe(counts["brand"]), "left")
        .select(brands["brand"], F.coalesce(counts["n"], F.lit(0)).cast("bigint").alias("online_orders_count"))
        .orderBy(F.col("online_orders_count").desc(), F.col("brand").asc_nulls_last())
    )


# --- per-customer statistics -------------------------------------------------

STATS_COLUMNS = ["customer_id", *NAMES, "total_revenue", "max_order", "min_order", "order_count", "avg_order"]


def customer_order_stats(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, grain: str = "line") -> DataFrame:
    """Per shopper: total revenue, largest, smallest and mean purchase, and order count.

    ``grain='line'`` takes max, min and mean over non-null line revenues;
    ``grain='order'`` over order values (an order's summed line revenue).
    order_count includes orders without lines. Shoppers without sales get zeros.
    At order grain an order counts once per shopper, however many rows name it.
    """
    named = orders.select("customer_id", "order_id").distinct() if grain == "order" else distinct_orders(orders)
    per_order = named.join(order_line_totals(lines), "order_id", "left")
    if grain == "line":
        agg = [
            F.max("max_line").alias("max_order"),
            F.min("min_line").alias("min_order"),
            F.sum("revenue").alias("rev_sum"),
            F.sum("n_rev").alias("rev_n"),
        ]
    elif grain == "order":
        agg = [
            F.max("revenue").alias("max_order"),
            F.min("revenue").alias("min_order"),
            F.sum("revenue").alias("rev_sum"),
            F.count("revenue").alias("rev_n"),
        ]
    else:
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("revenue").alias("total_revenue"), F.count_distinct("order_id").alias("order_count"), *agg
    )
    return _finish_stats(shoppers, per_customer)


def _finish_stats(shoppers: DataFrame, per_customer: DataFrame) -> DataFrame:
    zero = F.lit(0)
    mean = F.col("rev_sum").cast("double") / F.col("rev_n").cast("double")
    return shoppers.select("customer_id", *NAMES).join(per_customer, "customer_id", "left").select(
        "customer_id", *NAMES,
        F.coalesce("total_revenue", zero).cast(MONEY).alias("total_revenue"),
        F.coalesce("max_order", zero).cast(MONEY).alias("max_order"),
        F.coalesce("min_order", zero).cast(MONEY).alias("min_order"),
        F.coalesce("order_count", zero).cast("bigint").alias("order_count"),
        F.coalesce(F.when(F.col("rev_n") > 0, mean), F.lit(0.0)).alias("avg_order"),
    )


def customer_order_stats_window(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                                salts: int = 1024) -> DataFrame:
    """The line-grain statistics of :func:`customer_order_stats`, computed with window functions.

    Revenue comes from an inner join of lines and orders, which Spark splits where one
    order has very many lines; orders are counted over the order rows alone. Both use
    windows in two levels: the first runs over (customer, salt), the second combines at
    most ``salts`` partial rows per customer, so no level gathers a very active
    customer's rows in one window partition. Distinct orders are counted by flagging
    each order's first row, so no set of ids is held in memory.
    """
    placed = distinct_orders(orders).select("customer_id", "order_id")
    part, whole = Window.partitionBy("customer_id", "salt"), Window.partitionBy("customer_id")

    def salted(rows: DataFrame, by: str) -> DataFrame:
        return rows.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(salts)))

    sold = salted(distinct_lines(lines).join(placed, "order_id").withColumn("rev", line_revenue()), "order_item_id")
    revenue = sold.select(
        "customer_id", "salt",
        F.sum("rev").over(part).alias("p_sum"),
        F.max("rev").over(part).alias("p_max"),
        F.min("rev").over(part).alias("p_min"),
        F.count("rev").over(part).alias("p_n"),
    ).distinct().select(
        "customer_id",
        F.sum("p_sum").over(whole).alias("total_revenue"),
        F.max("p_max").over(whole).alias("max_order"),
        F.min("p_min").over(whole).alias("min_order"),
        F.sum("p_sum").over(whole).alias("rev_sum"),
        F.sum("p_n").over(whole).alias("rev_n"),
    ).distinct()
    earlier = F.lag("order_id").over(part.orderBy("order_id"))
    flagged = salted(placed, "order_id").withColumn("new_order", F.when(earlier.isNull() | (earlier != F.col("order_id")), 1).otherwise(0))
    counts = (
        flagged.select("customer_id", "salt", F.sum("new_order").over(part).alias("p_orders")).distinct()
        .select("customer_id", F.sum("p_orders").over(whole).alias("order_count")).distinct()
    )
    return _finish_stats(shoppers, counts.join(revenue, "customer_id", "left"))


def customer_stats_crosscheck(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows found more often in one of the two customer-statistics methods than in the other."""
    from shopstay.operators.quality import diff_results

    def rounded(df: DataFrame) -> DataFrame:
        return df.withColumn("avg_order", F.round("avg_order", 6))

    return diff_results(
        rounded(customer_order_stats(shoppers, orders, lines)),
        rounded(customer_order_stats_window(shoppers, orders, lines)),
        names=("group", "window"),
    )


def revenue_extremes(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 3) -> DataFrame:
    """Names and revenue of the k lowest- and k highest-revenue shoppers, lowest first."""
    rev = customer_revenue(shoppers.select("customer_id", *NAMES), orders, lines)
    return (
        extremes(rev, "customer_id", "total_revenue", k)
        .orderBy(F.col("total_revenue").asc(), F.col("customer_id").asc())
        .select(*NAMES, "total_revenue")
    )


def top_customers_by_segment(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue shoppers of every wealth segment (null is a segment)."""
    rev = customer_revenue(shoppers.select("customer_id", *NAMES, "wealth_segment"), orders, lines)
    ranked = top_k_per_group(
        rev, ["wealth_segment"], [F.col("total_revenue").desc(), F.col("customer_id").asc()], k, "segment_rank"
    )
    return ranked.select(
        "wealth_segment", F.col("segment_rank").cast("int").alias("segment_rank"), "customer_id", *NAMES,
        "total_revenue",
    ).orderBy(F.col("wealth_segment").asc_nulls_last(), "segment_rank")


# --- purchase sequences ----------------------------------------------------------

def second_purchase_line(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = 2) -> DataFrame:
    """Each shopper's n-th order line by date (null dates last), order_id, order_item_id, revenue."""
    rows = (
        distinct_lines(lines)
        .join(distinct_orders(orders).select("order_id", "customer_id", "order_date"), "order_id")
        .select("customer_id", "order_id", "order_date", "order_item_id", line_revenue().alias("order_amount"))
    )
    picked = nth_per_group(
        rows, ["customer_id"],
        [F.col("order_date").asc_nulls_last(), F.col("order_id").asc(), F.col("order_item_id").asc(),
         F.col("order_amount").asc_nulls_last()],
        n,
    )
    return shoppers.select("customer_id", *NAMES).join(picked, "customer_id").select(
        "customer_id", *NAMES, "order_id", "order_date", "order_amount"
    )


def second_purchase_order(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = 2) -> DataFrame:
    """Each shopper's n-th order having lines, by date (null last) then order_id, with its amount.

    An order delivered under several dates ranks once, by the earliest.
    """
    per_order = (
        orders.groupBy("order_id", "customer_id").agg(F.min("order_date").alias("order_date"))
        .join(order_line_totals(lines).select("order_id", "revenue"), "order_id")
    )
    picked = nth_per_group(per_order, ["customer_id"], [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()], n)
    return shoppers.select("customer_id", *NAMES).join(picked, "customer_id").select(
        "customer_id", *NAMES, "order_id", "order_date", F.col("revenue").cast(MONEY).alias("order_amount")
    )


def _day_gaps(dated: DataFrame) -> DataFrame:
    """Per (customer_id, order_date) with count n: the gap in days to the previous distinct date.

    The window runs over distinct order days of one customer, which is bounded by the
    length of the calendar, not by how many orders the customer placed.
    """
    days = dated.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))


def max_order_gap(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Longest gap in days between consecutive dated orders of shoppers with two or more of them."""
    dated = distinct_orders(orders).where(F.col("order_date").isNotNull()).select("customer_id", "order_date")
    per_customer = (
        _day_gaps(dated)
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("orders"),
            F.max("gap").alias("max_gap"),
            F.max(F.when(F.col("n") > 1, 0)).alias("same_day"),
        )
        .where(F.col("orders") >= 2)
    )
    return (
        shoppers.select("customer_id", *NAMES, "job_title")
        .join(per_customer, "customer_id")
        .select(
            "customer_id", *NAMES, "job_title",
            F.greatest("max_gap", "same_day").cast("int").alias("max_interval_days"),
        )
    )


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """How many consecutive pairs of a customer's approved orders lie each number of days apart."""
    dated = distinct_orders(orders).where(
        approved() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("customer_id", "order_date")
    days = _day_gaps(dated)
    later_days = days.where(F.col("gap").isNotNull()).groupBy(F.col("gap").cast("int").alias("gap_days")).agg(
        F.count(F.lit(1)).alias("gaps")
    )
    same_day = days.where(F.col("n") > 1).agg(F.sum(F.col("n") - 1).alias("gaps")).select(
        F.lit(0).alias("gap_days"), "gaps"
    ).where(F.col("gaps").isNotNull())
    return (
        later_days.unionByName(same_day)
        .groupBy("gap_days")
        .agg(F.sum("gaps").cast("bigint").alias("gaps"))
        .orderBy("gap_days")
    )


def first_purchase_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers active again in each later month."""
    from shopstay.functions.dates import first_of_month, months_between_whole

    active = (
        distinct_orders(orders)
        .where(approved() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", first_of_month("order_date").alias("month"))
        .dropDuplicates()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_between_whole("month", "cohort_month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_size",
        "active_customers", percent("active_customers", "cohort_size", 2).alias("retention_pct"),
    )


# --- customer value scores -------------------------------------------------------

RFM_CUTS = (0.2, 0.4, 0.6, 0.8)


def rfm_scores(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, as_of="2019-01-01",
               accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of every shopper with an approved order before ``as_of``.

    recency_days counts days from the last approved order to ``as_of``; frequency counts
    distinct approved orders; monetary sums their line revenue. Each score is 1 plus the
    number of quintile cut-offs the value passes (recency scores the other way: recent is
    high). The cut-offs are one global approximate-percentile aggregate (rank error about
    1/accuracy), attached as a scalar subquery, so no shopper ranking meets in one task.
    """
    cutoff = as_of_col(as_of)
    per_order = distinct_orders(orders).where(
        approved() & F.col("order_date").isNotNull() & (F.col("order_date") < cutoff)
    ).join(order_line_totals(lines).select("order_id", "revenue"), "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.datediff(cutoff, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("monetary"),
    )
    buyers = shoppers.select("customer_id").join(per_customer, "customer_id")
    cuts = buyers.agg(
        *[F.percentile_approx(c, list(RFM_CUTS), accuracy).alias(f"{c}_cuts")
          for c in ("recency_days", "frequency", "monetary")]
    )

    with_cuts = buyers.withColumn("cuts", cuts.select(F.struct(*cuts.columns)).scalar())

    def passed(col: str) -> Column:
        edges = F.col(f"cuts.{col}_cuts")
        return F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(F.col(col) > e, 1).otherwise(0))

    scored = with_cuts.select(
        "customer_id", "recency_days", "frequency", "monetary",
        (F.lit(5) - passed("recency_days")).alias("r_score"),
        (F.lit(1) + passed("frequency")).alias("f_score"),
        (F.lit(1) + passed("monetary")).alias("m_score"),
    )
    return scored.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))
