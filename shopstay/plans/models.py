"""Risk models trained and scored with Spark ML: booking cancellation and customer lapse.

Features are built with DataFrame expressions and aggregates; the model is a
Spark ML pipeline (imputation, one-hot encoding, logistic regression), so
training and scoring run on the executors. Rows are split into training and
held-out sets by a hash of their key, which is repeatable and independent of
partitioning; the held-out rows measure the model honestly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.functions.dates import completed_age
from shopstay.operators.shares import with_total
from shopstay.plans import hotel
from shopstay.plans.retail_base import approved, distinct_orders, order_line_totals

HELD_OUT_PERCENT = 20


def split_column(key: str) -> F.Column:
    """'test' for about HELD_OUT_PERCENT of keys (by hash), else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(100))
    return F.when(bucket < HELD_OUT_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def _pipeline(numeric: list[str], categorical: list[str], label: str, trees: bool = False) -> Pipeline:
    filled = [f"{c}_f" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=filled, strategy="median")]
    indexed = [f"{c}_i" for c in categorical]
    coded = [f"{c}_v" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=coded, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=filled + coded, outputCol="features"))
    if trees:
        stages.append(GBTClassifier(featuresCol="features", labelCol=label, maxIter=40, maxDepth=4, seed=7))
    else:
        stages.append(LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01))
    return Pipeline(stages=stages)


def _score(model_input: DataFrame, numeric, categorical, label: str, key: str) -> DataFrame:
    cats = [c for c in categorical]
    prepared = model_input.withColumn("split", split_column(key))
    for c in cats:
        prepared = prepared.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    for c in numeric:
        prepared = prepared.withColumn(c, F.col(c).cast("double"))
    train = prepared.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _pipeline(numeric, cats, label).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(prepared)
    return scored.withColumn("probability_1", vector_to_array("probability")[1])


# --- cancellation risk -----------------------------------------------------------------

BOOKING_NUMERIC = [
    "lead_time", "n_adults", "n_children", "weekend_nights", "week_nights", "car_parking_space",
    "repeated_guest", "previous_cancellations", "previous_bookings_not_canceled", "avg_room_price",
    "special_requests", "month",
]
BOOKING_CATEGORICAL = ["meal_plan", "room_type", "market_segment"]


def cancellation_risk_model(bookings: DataFrame) -> DataFrame:
    """Every distinct booking with its cancellation probability from a model trained on the others.

    Columns: id, status, split, canceled (the label), cancel_probability, predicted_canceled.
    """
    rows = hotel.distinct_bookings(bookings).withColumn(
        "canceled", (F.col("status") == F.lit(hotel.CANCELED)).cast("double")
    )
    scored = _score(rows, BOOKING_NUMERIC, BOOKING_CATEGORICAL, "canceled", "id")
    return scored.select(
        "id", "status", "split", F.col("canceled").cast("int").alias("canceled"),
        F.col("probability_1").alias("cancel_probability"),
        (F.col("probability_1") >= 0.5).alias("predicted_canceled"),
    )


# --- customer lapse risk -----------------------------------------------------------------

HORIZON_MONTHS = 6
CUSTOMER_NUMERIC = [
    "days_since_last", "orders", "orders_90", "orders_180", "monthly_rate", "revenue", "units", "online_share",
    "tenure_days", "age",
]
CUSTOMER_CATEGORICAL = ["wealth_segment", "job_industry_category", "owns_car_s"]


def _history_features(shoppers: DataFrame, approved_orders: DataFrame, as_of: F.Column) -> DataFrame:
    """Per shopper, features of their approved orders dated before ``as_of``.

    Both frames carry ``end_date`` (the last order date), which ``as_of`` may refer to.
    """
    before = approved_orders.where(F.col("order_date") < as_of)
    age_days = F.datediff(as_of, F.col("order_date"))
    per_customer = before.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"),
        F.min("order_date").alias("first_date"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(age_days <= 90, F.col("order_id"))).alias("orders_90"),
        F.count_distinct(F.when(age_days <= 180, F.col("order_id"))).alias("orders_180"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("units").cast("double").alias("units"),
        F.avg(F.col("online_order").cast("double")).alias("online_share"),
    )
    return shoppers.select(
        "customer_id", "wealth_segment", "job_industry_category",
        F.col("owns_car").cast("string").alias("owns_car_s"), "dob", "end_date",
    ).join(per_customer, "customer_id", "left").select(
        "customer_id", "wealth_segment", "job_industry_category", "owns_car_s",
        F.datediff(as_of, "last_date").alias("days_since_last"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("orders_90", F.lit(0)).alias("orders_90"),
        F.coalesce("orders_180", F.lit(0)).alias("orders_180"),
        (F.coalesce("orders", F.lit(0)) * 30.0 / (F.datediff(as_of, "first_date") + 30)).alias("monthly_rate"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        "online_share",
        F.datediff(as_of, "first_date").alias("tenure_days"),
        completed_age("dob", as_of).alias("age"),
    )


def lapse_risk_model(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                     horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Every shopper's probability of placing no approved order in the next ``horizon_months``.

    The model learns from a past cut-off (the last order date minus the horizon):
    features from orders before it, label "no approved order in the following
    horizon". It then scores every shopper with features up to the end of the data.
    Columns: customer_id, split, lapsed_at_cutoff (the training label),
    lapse_probability (looking forward from the end of the data), predicted_lapse.
    """
    approved_orders = (
        distinct_orders(orders)
        .where(approved() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .join(order_line_totals(lines).select("order_id", "revenue", "units"), "order_id", "left")
    )
    end = approved_orders.agg(F.max("order_date").alias("end_date"))
    end_date = F.col("end_date")
    cutoff = F.add_months(end_date, -horizon_months)
    shoppers_e = with_total(shoppers, end)
    orders_e = with_total(approved_orders, end)

    train_x = _history_features(shoppers_e, orders_e, cutoff)
    came_back = (
        orders_e.where((F.col("order_date") >= cutoff) & (F.col("order_date") <= end_date))
        .select("customer_id").distinct().withColumn("returned", F.lit(1))
    )
    train = train_x.join(came_back, "customer_id", "left").withColumn(
        "lapsed", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0)
    ).drop("returned")
    train = train.withColumn("split", split_column("customer_id"))
    numeric, cats = CUSTOMER_NUMERIC, CUSTOMER_CATEGORICAL
    prepared = train
    for c in cats:
        prepared = prepared.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    for c in numeric:
        prepared = prepared.withColumn(c, F.col(c).cast("double"))
    train_rows = prepared.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _pipeline(numeric, cats, "lapsed").fit(train_rows)
    finally:
        train_rows.unpersist()

    now_x = _history_features(shoppers_e, orders_e, F.date_add(end_date, 1))
    for c in cats:
        now_x = now_x.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    for c in numeric:
        now_x = now_x.withColumn(c, F.col(c).cast("double"))
    now = model.transform(now_x).select(
        "customer_id", vector_to_array("probability")[1].alias("lapse_probability")
    )
    past = model.transform(prepared).select(
        "customer_id", "split", F.col("lapsed").cast("int").alias("lapsed_at_cutoff"),
        vector_to_array("probability")[1].alias("cutoff_probability"),
    )
    return past.join(now, "customer_id").select(
        "customer_id", "split", "lapsed_at_cutoff", "cutoff_probability", "lapse_probability",
        (F.col("lapse_probability") >= 0.5).alias("predicted_lapse"),
    )
