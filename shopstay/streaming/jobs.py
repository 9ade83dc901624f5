"""Structured Streaming jobs over arriving order rows, booking rows and feed lines.

Each job reads its table as a file stream, keeps its progress in a checkpoint,
and writes results with ``foreachBatch``. Every write either replaces the whole
result (per-day monitors, whose result is one row per day) or replaces whole
partitions (dynamic overwrite) keyed by month and micro-batch id, so a batch
replayed after a failure rewrites the same files: a stop at any point followed by
a restart neither loses nor doubles rows.

Exact repeats are removed with a streaming ``dropDuplicates`` over the whole row
(its state is partitioned by row across executors; use the RocksDB state store
for large state). No watermark is used, so a row is never dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstay.plans import hotel, loading
from shopstay.plans.retail_base import MONEY, approved, order_line_totals

LATE_AFTER_DAYS = 2


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a file or a folder of part files.

    The last letter is written as a pattern because a stream accepts a single file only
    as the match of one. For a landing folder use :func:`landing_stream`.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[t]")


def landing_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the Parquet files dropped into a landing folder, oldest first.

    Each micro-batch takes at most ``max_files_per_trigger`` files, so a backlog is
    worked off in bounded batches rather than one batch of everything.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)


# --- late order monitor -------------------------------------------------------------

LATE_SCHEMA = "rows bigint, late_rows bigint, max_delay_days int, loaded_date date"


def late_orders(orders_stream: DataFrame, dest: str, checkpoint: str) -> None:
    """Rows landing per day of loaded_at: how many, how many late (> 2 days), the largest delay.

    A running aggregate per landing day (complete mode: the state and the result hold
    one row per day); each batch replaces the result.
    """
    rows = orders_stream.dropDuplicates()
    landed = F.to_date("loaded_at")
    delay = F.datediff(landed, F.col("order_date"))
    per_day = rows.groupBy(landed.alias("loaded_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > LATE_AFTER_DAYS).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select("rows", "late_rows", "max_delay_days", "loaded_date").write.mode("overwrite").parquet(dest)

    run_until_caught_up(per_day, write, checkpoint, output_mode="complete")


def read_late_orders(spark: SparkSession, dest: str) -> DataFrame:
    return _read_or_empty(spark, dest, LATE_SCHEMA).select("loaded_date", "rows", "late_rows", "max_delay_days")


# --- arrivals per day ------------------------------------------------------------------

ARRIVALS_SCHEMA = "bookings bigint, guests bigint, canceled bigint, arrival_date date"


def arrivals_per_day(bookings_stream: DataFrame, dest: str, checkpoint: str) -> None:
    """Running bookings, guests and cancellations per valid arrival date; repeats count once."""
    rows = bookings_stream.dropDuplicates()
    per_day = (
        rows.select(hotel.arrival_date().alias("arrival_date"), hotel.guests().alias("g"), "status")
        .where(F.col("arrival_date").isNotNull())
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("g").cast("bigint").alias("guests"),
            F.count_if(F.col("status") == F.lit(hotel.CANCELED)).alias("canceled"),
        )
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select("bookings", "guests", "canceled", "arrival_date").write.mode("overwrite").parquet(dest)

    run_until_caught_up(per_day, write, checkpoint, output_mode="complete")


def read_arrivals(spark: SparkSession, dest: str) -> DataFrame:
    return _read_or_empty(spark, dest, ARRIVALS_SCHEMA).select("arrival_date", "bookings", "guests", "canceled")


# --- daily revenue --------------------------------------------------------------------

FACT_SCHEMA = "order_id bigint, revenue decimal(38,3), order_date date, order_month date, batch_id bigint"
DAILY_SCHEMA = "order_date date, approved_orders bigint, revenue decimal(38,3), order_month date"


def daily_revenue(orders_stream: DataFrame, lines: DataFrame, dest: str, checkpoint: str) -> None:
    """Approved orders and revenue per order day, kept current as order rows arrive.

    New distinct approved rows are stored as facts partitioned by (order month,
    batch id) with their order's line revenue; then only the months a batch touched
    are recomputed from their facts, so a row landing 90 days late updates its day.
    """
    spark = orders_stream.sparkSession
    # The static side of a stream-static join is re-read every micro-batch; keeping
    # the per-order totals persisted folds the lines once for the whole run.
    totals = order_line_totals(lines).select("order_id", "revenue").persist(StorageLevel.MEMORY_AND_DISK)
    fresh = (
        orders_stream.dropDuplicates()
        .where(approved() & F.col("order_date").isNotNull())
        .join(totals, "order_id", "left")
        .select("order_id", "revenue", "order_date")
    )
    facts_path, daily_path = f"{dest}/facts", f"{dest}/daily"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("order_month", F.trunc("order_date", "month")).persist()
        try:
            # the months a batch touches: a few values, bounded by the calendar
            months = [r[0] for r in batch.select("order_month").distinct().collect()]
            if not months:
                return
            _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), facts_path,
                                  "order_month", "batch_id")
            facts = spark.read.schema(FACT_SCHEMA).parquet(facts_path).where(F.col("order_month").isin(*months))
            # an order delivered again counts once in its day, with the revenue known last
            once = facts.groupBy("order_month", "order_date", "order_id").agg(F.max_by("revenue", "batch_id").alias("revenue"))
            per_day = once.groupBy("order_month", "order_date").agg(
                F.count("order_id").alias("approved_orders"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
            )
            _overwrite_partitions(
                per_day.select("order_date", "approved_orders", "revenue", "order_month"), daily_path, "order_month"
            )
        finally:
            batch.unpersist()

    try:
        run_until_caught_up(fresh, write, checkpoint)
    finally:
        totals.unpersist()


def read_daily_revenue(spark: SparkSession, dest: str) -> DataFrame:
    return _read_or_empty(spark, f"{dest}/daily", DAILY_SCHEMA).select("order_date", "approved_orders", "revenue")


# --- continuous daily load ------------------------------------------------------------------

LANDED_SCHEMA = "file_name string, line_no int, received_at timestamp_ntz, line string, batch_id bigint, run_date date"


def feed_ingest(feed_stream: DataFrame, dest: str, checkpoint: str) -> None:
    """Run the daily load as feed lines arrive.

    Each batch lands its raw lines (partitioned by run_date and batch id), then
    reloads only the run dates it touched from everything landed for them; the
    latest copy of each file wins, so re-sent and late files land where they belong.
    """
    spark = feed_stream.sparkSession
    landed_path, load_path = f"{dest}/landed", f"{dest}/load"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # the run dates a batch touches: a few values, one per delivery day
            dates = [r[0] for r in batch.select("run_date").distinct().collect()]
            if not dates:
                return
            _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), landed_path,
                                  "run_date", "batch_id")
            landed = (
                spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
                .where(F.col("run_date").isin(*dates))
                .drop("batch_id")
                .dropDuplicates(["file_name", "line_no", "received_at"])
            )
            loading.load_feed(landed, load_path, dates)
        finally:
            batch.unpersist()

    run_until_caught_up(feed_stream, write, checkpoint)


def read_feed_ingest(spark: SparkSession, dest: str) -> DataFrame:
    return loading.loaded_lines(spark, f"{dest}/load")
