"""Daily CSV feed files, delivered as raw lines (file_name, line_no, run_date, received_at, line).

A file is every line of one ``file_name``; when a file was re-sent, only the copy
with the latest ``received_at`` counts. Line 1 is the header, empty lines are
skipped, fields split at commas outside double quotes, quotes are removed and
blanks trimmed. Fields bind by position to the source's declared columns.

All parsing is built-in Column expressions (split, transform, try_cast, regex
checks), so a feed of any size is parsed inside whole-stage code generation with
no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Split at commas that are followed by an even number of double quotes.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Declared columns of each retail source, in file order: (header name, type, length limit).
# Types name the column type in the target table; limits apply to strings only.
RETAIL_SOURCES = {
    "customer": [
        ("customer_id", "bigint", None), ("first_name", "string", 255), ("last_name", "string", 255),
        ("gender", "string", 1), ("DOB", "date", None), ("job_title", "string", 255),
        ("job_industry_category", "string", 255), ("wealth_segment", "string", 255),
        ("deceased_indicator", "string", 1), ("owns_car", "boolean", None), ("address", "string", 255),
        ("postcode", "string", 20), ("state", "string", 100), ("country", "string", 100),
        ("property_valuation", "decimal", None),
    ],
    "product": [
        ("product_id", "bigint", None), ("brand", "string", 255), ("product_line", "string", 255),
        ("product_class", "string", 255), ("product_size", "string", 255), ("list_price", "decimal", None),
        ("standard_cost", "decimal", None),
    ],
    "orders": [
        ("order_id", "bigint", None), ("customer_id", "bigint", None), ("order_date", "date", None),
        ("online_order", "boolean", None), ("order_status", "string", 50),
    ],
    "order_items": [
        ("order_item_id", "bigint", None), ("order_id", "bigint", None), ("product_id", "bigint", None),
        ("quantity", "int", None), ("item_list_price_at_sale", "decimal", None),
        ("item_standard_cost_at_sale", "decimal", None),
    ],
}

# Table column name of each feed column whose header spelling differs.
TABLE_NAME = {"DOB": "dob"}

# The hotel file's 19 columns in file order, as booking columns (ID is id, date is day).
HOTEL_COLUMNS = [
    ("id", "string"), ("n_adults", "int"), ("n_children", "int"), ("weekend_nights", "int"),
    ("week_nights", "int"), ("meal_plan", "string"), ("car_parking_space", "int"), ("room_type", "string"),
    ("lead_time", "int"), ("year", "int"), ("month", "int"), ("day", "int"), ("market_segment", "string"),
    ("repeated_guest", "int"), ("previous_cancellations", "int"), ("previous_bookings_not_canceled", "int"),
    ("avg_room_price", "double"), ("special_requests", "int"), ("status", "string"),
]

MONEY = "decimal(18,3)"
TRUE_WORDS = ("true", "yes", "y", "t", "1")
FALSE_WORDS = ("false", "no", "n", "f", "0")
INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DOUBLE_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def source_of(file_name: Column) -> Column:
    """The source name: the file name before its first '/'."""
    return F.substring_index(file_name, "/", 1)


def latest_copies(feed: DataFrame) -> DataFrame:
    """Lines of the latest received copy of every file.

    The latest ``received_at`` is aggregated per file (one row per file) and joined
    back, so a very large file never has to sit in one window partition.
    """
    latest = feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return feed.join(latest, ["file_name", "received_at"], "left_semi")


def split_fields(line: Column) -> Column:
    """The trimmed, unquoted fields of a CSV line as an array of strings.

    Lines without a double quote (nearly all) split on a plain comma; only quoted
    lines pay for the quote-aware pattern.
    """
    quoted = F.transform(F.split(line, FIELD_SPLIT, -1), lambda f: F.trim(F.regexp_replace(f, '"', "")))
    plain = F.transform(F.split(line, ",", -1), lambda f: F.trim(f))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def parsed_lines(feed: DataFrame, sources) -> DataFrame:
    """Data lines of the counted copy of each file of ``sources``, with their fields.

    Adds ``source``, ``fields`` and ``header_fields`` (the field count of the file's
    header line). Header and empty lines are dropped; repeated lines are kept.
    """
    picked = feed.withColumn("source", source_of(F.col("file_name"))).where(F.col("source").isin(*sources))
    counted = latest_copies(picked)
    headers = counted.where(F.col("line_no") == 1).select(
        "file_name", F.size(split_fields(F.col("line"))).alias("header_fields")
    )
    data = counted.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != F.lit("")))
    return data.withColumn("fields", split_fields(F.col("line"))).join(headers, "file_name", "left")


def field(i: int) -> Column:
    """The i-th field (0-based); null when missing or empty."""
    v = F.get(F.col("fields"), i)
    return F.when(v != F.lit(""), v)


def is_integer(v: Column, type_name: str) -> Column:
    return v.rlike(INTEGER_RE) & v.try_cast(type_name).isNotNull()


def type_ok(v: Column, kind: str) -> Column:
    """True when the non-null text ``v`` is a valid value of ``kind``."""
    if kind in ("bigint", "int"):
        return is_integer(v, kind)
    if kind == "decimal":
        return v.rlike(DECIMAL_RE) & v.try_cast(MONEY).isNotNull()
    if kind == "date":
        return v.rlike(DATE_RE) & v.try_cast("date").isNotNull()
    if kind == "boolean":
        return F.lower(v).isin(*TRUE_WORDS, *FALSE_WORDS)
    if kind == "double":
        return v.rlike(DOUBLE_RE) & v.try_cast("double").isNotNull()
    return F.lit(True)


def typed(v: Column, kind: str) -> Column:
    """Text ``v`` as a value of ``kind``; null when it is not one."""
    if kind in ("bigint", "int"):
        return F.when(is_integer(v, kind), v.try_cast(kind))
    if kind == "decimal":
        return F.when(type_ok(v, kind), v.try_cast(MONEY))
    if kind == "date":
        return F.when(type_ok(v, kind), v.try_cast("date"))
    if kind == "boolean":
        low = F.lower(v)
        return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
    if kind == "double":
        return F.when(type_ok(v, kind), v.try_cast("double"))
    return v


def first_failure(source: str) -> Column:
    """The first reason a line of ``source`` cannot be typed, as struct(column_name, reason); null if valid."""
    cols = RETAIL_SOURCES[source]
    checks = [
        F.when(
            F.size("fields") != F.col("header_fields"),
            F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("field_count").alias("reason")),
        )
    ]
    key = field(0)
    checks.append(
        F.when(
            key.isNull() | ~is_integer(key, "bigint"),
            F.struct(F.lit(cols[0][0]).alias("column_name"), F.lit("bad_key").alias("reason")),
        )
    )
    for i, (name, kind, limit) in enumerate(cols):
        v = field(i)
        if kind == "string":
            bad, reason = F.length(v) > limit, "too_long"
        else:
            bad, reason = ~type_ok(v, kind), "bad_type"
        checks.append(
            F.when(v.isNotNull() & bad, F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason")))
        )
    return F.coalesce(*checks)


def conform(feed: DataFrame, source: str, parsed: bool = False) -> DataFrame:
    """Every data line of ``source`` with its first failure (null when the line is valid).

    ``feed`` is raw feed lines, or with ``parsed=True`` the output of :func:`parsed_lines`.
    """
    lines = feed.where(F.col("source") == F.lit(source)) if parsed else parsed_lines(feed, [source])
    return lines.withColumn("failure", first_failure(source))


def typed_columns(source: str) -> list[Column]:
    """The typed table columns of a valid ``source`` line."""
    return [
        typed(field(i), kind).alias(TABLE_NAME.get(name, name))
        for i, (name, kind, _limit) in enumerate(RETAIL_SOURCES[source])
    ]


_SPARK_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "decimal": T.DecimalType(18, 3), "date": T.DateType(),
    "boolean": T.BooleanType(), "string": T.StringType(), "double": T.DoubleType(),
}


def snapshot_schema(source: str) -> T.StructType:
    """Schema of a source's typed snapshot (provenance columns, then table columns)."""
    fields = [
        T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()), T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("record_key", T.LongType()),
    ]
    fields += [
        T.StructField(TABLE_NAME.get(name, name), _SPARK_TYPES[kind]) for name, kind, _l in RETAIL_SOURCES[source]
    ]
    fields.append(T.StructField("run_date", T.DateType()))
    return T.StructType(fields)


def table_columns(source: str) -> list[str]:
    return [TABLE_NAME.get(name, name) for name, _k, _l in RETAIL_SOURCES[source]]


def checked_lines(feed: DataFrame, parsed: bool = False) -> DataFrame:
    """Every retail data line with its first failure (null when valid).

    One branch per source: each branch reads and parses only its own source's lines,
    so the feed is parsed once in total and every branch keeps a compact expression.
    """
    lines = feed if parsed else parsed_lines(feed, list(RETAIL_SOURCES))
    out = None
    for source in RETAIL_SOURCES:
        part = conform(lines, source, parsed=True)
        out = part if out is None else out.unionByName(part)
    return out


def rejects(feed: DataFrame, parsed: bool = False) -> DataFrame:
    """Every retail data line that cannot be typed, with the failing column and the reason."""
    return checked_lines(feed, parsed).where(F.col("failure").isNotNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "run_date",
        F.col("failure.column_name").alias("column_name"), F.col("failure.reason").alias("reason"),
    )


def valid_rows(feed: DataFrame, source: str, parsed: bool = False) -> DataFrame:
    """Typed rows of the valid lines of ``source`` plus their provenance columns."""
    return conform(feed, source, parsed).where(F.col("failure").isNull()).select(
        "run_date", "source", "file_name", F.col("line_no").cast("int").alias("line_no"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.get(F.col("fields"), 0).cast("bigint").alias("record_key"),
        *typed_columns(source),
    )


def booking_file_rows(feed: DataFrame) -> DataFrame:
    """Typed booking rows of the hotel files; malformed or missing values become null, rows are kept."""
    lines = parsed_lines(feed, ["hotels"])
    cols = [typed(field(i), kind).alias(name) for i, (name, kind) in enumerate(HOTEL_COLUMNS)]
    return lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), *cols, "run_date", "received_at")


def booking_file_rejects(feed: DataFrame) -> DataFrame:
    """Hotel data lines with a problem, and the first one found.

    In order: a field count different from the header's ('field_count'), an empty
    id ('bad_key'), or a non-empty value that is not of its column's type
    ('bad_type', the first such column in file order). The booking read keeps these
    lines with nulls in place of bad values; this report says which lines those are.
    """
    checks = [
        F.when(
            F.size("fields") != F.col("header_fields"),
            F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("field_count").alias("reason")),
        ),
        F.when(field(0).isNull(), F.struct(F.lit("id").alias("column_name"), F.lit("bad_key").alias("reason"))),
    ]
    for i, (name, kind) in enumerate(HOTEL_COLUMNS):
        v = field(i)
        if kind != "string":
            checks.append(
                F.when(v.isNotNull() & ~type_ok(v, kind),
                       F.struct(F.lit(name).alias("column_name"), F.lit("bad_type").alias("reason")))
            )
    lines = parsed_lines(feed, ["hotels"]).withColumn("failure", F.coalesce(*checks))
    return lines.where(F.col("failure").isNotNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "run_date",
        F.col("failure.column_name").alias("column_name"), F.col("failure.reason").alias("reason"),
    )
