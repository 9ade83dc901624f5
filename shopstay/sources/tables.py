"""Reading the shop and hotel Parquet tables.

Tables live as ``<folder>/<name>.parquet`` (a file or a directory of part files).
Reads select the declared columns with their declared types, so a wider file
never leaks extra columns into a plan, a drifted physical type is cast back, and
column pruning still reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared types of the shop and hotel tables (DDL column lists, in table order).
TABLE_DDL = {
    "shoppers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, gender STRING, dob DATE, job_title STRING, "
        "job_industry_category STRING, wealth_segment STRING, deceased_indicator STRING, owns_car BOOLEAN, "
        "address STRING, postcode STRING, state STRING, country STRING, property_valuation DECIMAL(18,3)"
    ),
    "products": (
        "product_id BIGINT, brand STRING, product_line STRING, product_class STRING, product_size STRING, "
        "list_price DECIMAL(18,3), standard_cost DECIMAL(18,3)"
    ),
    "shop_orders": (
        "order_id BIGINT, customer_id BIGINT, order_date DATE, online_order BOOLEAN, order_status STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
        "item_list_price_at_sale DECIMAL(18,3), item_standard_cost_at_sale DECIMAL(18,3)"
    ),
    "bookings": (
        "id STRING, n_adults INT, n_children INT, weekend_nights INT, week_nights INT, meal_plan STRING, "
        "car_parking_space INT, room_type STRING, lead_time INT, year INT, month INT, day INT, "
        "market_segment STRING, repeated_guest INT, previous_cancellations INT, "
        "previous_bookings_not_canceled INT, avg_room_price DOUBLE, special_requests INT, status STRING"
    ),
    "feed_lines": "file_name STRING, line_no INT, run_date DATE, received_at TIMESTAMP_NTZ, line STRING",
}

# The normalised schema that is filled from the retail tables.
NORMALIZED_DDL = {
    "place": "postcode INT, state STRING, country STRING, property_valuation INT",
    "customer": (
        "customer_id BIGINT, postcode INT, deceased_indicator BOOLEAN, last_name STRING, first_name STRING, dob DATE, "
        "gender STRING, address STRING, owns_car BOOLEAN, job_title STRING, job_industry_category STRING, "
        "wealth_segment STRING"
    ),
    "product": "product_id BIGINT, brand STRING, product_class STRING, product_line STRING, product_size STRING",
    "transaction": (
        "transaction_id BIGINT, customer_id BIGINT, product_id BIGINT, transaction_date TIMESTAMP_NTZ, "
        "online_order BOOLEAN, order_status STRING, list_price DECIMAL(10,3), standard_cost DECIMAL(10,3)"
    ),
}


# Declared columns of each table, in table order (the names of TABLE_DDL).
COLUMNS = {
    "shoppers": [
        "customer_id", "first_name", "last_name", "gender", "dob", "job_title",
        "job_industry_category", "wealth_segment", "deceased_indicator", "owns_car",
        "address", "postcode", "state", "country", "property_valuation",
    ],
    "products": [
        "product_id", "brand", "product_line", "product_class", "product_size",
        "list_price", "standard_cost",
    ],
    "shop_orders": [
        "order_id", "customer_id", "order_date", "online_order", "order_status", "loaded_at",
    ],
    "order_lines": [
        "order_item_id", "order_id", "product_id", "quantity", "item_list_price_at_sale",
        "item_standard_cost_at_sale",
    ],
    "bookings": [
        "id", "n_adults", "n_children", "weekend_nights", "week_nights", "meal_plan",
        "car_parking_space", "room_type", "lead_time", "year", "month", "day",
        "market_segment", "repeated_guest", "previous_cancellations",
        "previous_bookings_not_canceled", "avg_room_price", "special_requests", "status",
    ],
    "feed_lines": ["file_name", "line_no", "run_date", "received_at", "line"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table as its declared columns and types, in order.

    A column stored with a wider or narrower physical type is cast to the declared
    one; casts to the type a column already has are removed by the optimizer.
    """
    df = spark.read.parquet(table_path(folder, name))
    if name not in TABLE_DDL:
        return df
    declared = T.StructType.fromDDL(TABLE_DDL[name])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, folder).shoppers``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
