"""Filling the normalised schema (place, customer, product, transaction) from the retail tables.

The normalised model keeps one place per postcode, a boolean deceased flag, a
product table without prices, and one transaction per order line. Postcodes whose
customers disagree are reported, and the place takes the tuple most of them carry.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstay.sources.csv_files import fill_tables
from shopstay.sources.tables import Tables

PLACE = ["state", "country", "property_valuation"]


def _postcoded(shoppers: DataFrame) -> DataFrame:
    """Shoppers whose postcode text is an integer, with that integer as ``pc``."""
    return shoppers.withColumn("pc", F.col("postcode").try_cast("int")).where(F.col("pc").isNotNull())


def normalized_places(shoppers: DataFrame) -> DataFrame:
    """One (state, country, valuation) per postcode: the tuple most shoppers carry.

    Ties go to the smallest tuple, comparing state, country, then valuation, null
    first. This is one aggregate: the minimum of (-count, state, country, valuation).
    """
    counted = _postcoded(shoppers).groupBy("pc", *PLACE).agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("pc").agg(F.min(F.struct((-F.col("n")).alias("neg"), *PLACE)).alias("t"))
    return best.select(
        F.col("pc").alias("postcode"),
        F.col("t.state").alias("state"),
        F.col("t.country").alias("country"),
        F.col("t.property_valuation").cast("int").alias("property_valuation"),
    )


def postcode_conflicts(shoppers: DataFrame) -> DataFrame:
    """Postcodes whose shoppers carry two or more distinct (state, country, valuation) tuples."""
    counted = _postcoded(shoppers).groupBy("pc", *PLACE).agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.groupBy("pc")
        .agg(F.count(F.lit(1)).alias("tuples"), F.sum("n").cast("bigint").alias("customers"))
        .where(F.col("tuples") >= 2)
        .select(F.col("pc").alias("postcode"), "tuples", "customers")
    )


def normalized_customers(shoppers: DataFrame) -> DataFrame:
    """Retail customers with postcode as int and deceased_indicator as boolean (Y/N, else null)."""
    flag = F.col("deceased_indicator")
    return shoppers.select(
        "customer_id",
        F.col("postcode").try_cast("int").alias("postcode"),
        F.when(flag == F.lit("Y"), F.lit(True)).when(flag == F.lit("N"), F.lit(False)).alias("deceased_indicator"),
        "last_name", "first_name", "dob", "gender", "address", "owns_car", "job_title",
        "job_industry_category", "wealth_segment",
    )


def normalized_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "brand", "product_class", "product_line", "product_size")


def normalized_transactions(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One transaction per distinct order line with its order's customer, date and status."""
    joined = lines.join(orders, "order_id")  # repeated deliveries fall to the distinct below
    return joined.select(
        F.col("order_item_id").alias("transaction_id"),
        "customer_id",
        "product_id",
        F.col("order_date").cast("timestamp_ntz").alias("transaction_date"),
        "online_order",
        "order_status",
        F.col("item_list_price_at_sale").try_cast("decimal(10,3)").alias("list_price"),
        F.col("item_standard_cost_at_sale").try_cast("decimal(10,3)").alias("standard_cost"),
    ).distinct()


def normalize(shoppers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """The whole normalised schema at once: place, customer, product, transaction, and the
    postcode conflicts the place table had to resolve."""
    return {
        "place": normalized_places(shoppers),
        "customer": normalized_customers(shoppers),
        "product": normalized_products(products),
        "transaction": normalized_transactions(orders, lines),
        "conflicts": postcode_conflicts(shoppers),
    }


def store_normalized(spark: SparkSession, folder: str, location: str, prefix: str = "") -> list[str]:
    """Fill the tables place, customer, product and transaction from the retail tables in ``folder``.

    The files go under ``location``, table names get ``prefix``. A rerun over the same
    tables leaves the same rows.
    """
    t = Tables(spark, folder)
    frames = normalize(t.shoppers, t.products, t.shop_orders, t.order_lines)
    return fill_tables(spark, {name: frames[name] for name in ("place", "customer", "product", "transaction")}, location, prefix)


#: The constraints that the normalised schema declares: kind, table, column, and what it refers to or is limited by.
CONSTRAINTS = [
    ("primary_key", "place", "postcode", None),
    ("primary_key", "customer", "customer_id", None),
    ("primary_key", "product", "product_id", None),
    ("primary_key", "transaction", "transaction_id", None),
    ("foreign_key", "customer", "postcode", "place"),
    ("foreign_key", "transaction", "customer_id", "customer"),
    ("foreign_key", "transaction", "product_id", "product"),
    ("length", "customer", "gender", 1),
    ("length", "customer", "first_name", 50),
    ("length", "customer", "last_name", 50),
]


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint: the rows of its table and how many of them violate it.

    Keys are counted per value first, so a value on a third of all rows is one row when
    it is compared. Blanks at a text's end do not count towards its length.
    """
    checks = []
    for kind, table, column, other in CONSTRAINTS:
        if kind == "length":
            counted = tables[table].select(F.lit(1).alias("n"), (F.length(F.rtrim(F.col(column))) > other).alias("broken"))
        else:
            counted = tables[table].groupBy(column).agg(F.count("*").alias("n"))
        if kind == "primary_key":
            counted = counted.select("n", (F.col(column).isNull() | (F.col("n") > 1)).alias("broken"))
        elif kind == "foreign_key":
            parents = tables[other].select(column, F.lit(True).alias("found")).distinct()
            counted = counted.join(parents, column, "left").select("n", (F.col(column).isNotNull() & F.col("found").isNull()).alias("broken"))
        zero = F.lit(0)
        rows, violations = F.coalesce(F.sum("n"), zero), F.coalesce(F.sum(F.when(F.col("broken"), F.col("n"))), zero)
        named = [F.lit(value).alias(name) for name, value in (("table_name", table), ("column_name", column), ("constraint_type", kind))]
        checks.append(counted.agg(rows.cast("long").alias("rows"), violations.cast("long").alias("violations")).select(*named, "rows", "violations"))
    return functools.reduce(DataFrame.unionByName, checks)


def load_and_check(spark: SparkSession, folder: str, location: str, prefix: str = "") -> DataFrame:
    """Fill the stored tables of the normalised schema (see :func:`store_normalized`) and check them; violating rows stay."""
    names = store_normalized(spark, folder, location, prefix)
    return check_constraints({name.removeprefix(prefix): spark.table(name) for name in names})
