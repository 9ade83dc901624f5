"""The daily load: conform each run date's feed files and keep typed snapshots.

``load_run_date`` writes one run date's valid lines of each retail source to the
source's snapshot table, in a partition of its own load (``<dest>/<source>/load=.../
run_date=...``), and rejected lines beside them with a reason. Its last step records the
load as the current one of its run dates. Readers take current loads only, so a load
replaces its dates as a whole, also where it has no rows, and one that stops half way
changes nothing. The dated partitions are the change log of each table. A table's state after run
date D is its base merged, key by key, with the latest change up to D, and can be
stored as the snapshot of D in the same way. Loading or merging a date again replaces
only that date and deletes no files, so every step is safe to rerun.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstay.sources import feed as fd

#: Stands for the time before the first run date.
BEFORE_ALL = _dt.date(1000, 1, 1)
LOAD_COLUMNS = ["run_date", "source", "file_name", "line_no", "record_key"]


LOADS_SCHEMA = "run_date date, source string, load string"


def _append_load(df: DataFrame, dest: str, source: str, load: str, order: Sequence[str]) -> None:
    """Write the rows of one load, ``order`` telling them apart; large dates are spread over several tasks, small ones share one."""
    spread = df.hint("rebalance", "run_date", *order)
    spread.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load", "run_date").parquet(f"{dest}/{source}")


def _record_load(spark: SparkSession, dest: str, load: str, run_dates: Sequence, sources: Sequence[str]) -> None:
    """Make ``load`` the current one of these run dates and sources."""
    rows = [(d, source, load) for d in run_dates for source in sources]
    spark.createDataFrame(rows, LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{dest}/_loads")


def _read_current(spark: SparkSession, dest: str, source: str, schema: T.StructType) -> DataFrame:
    """The rows of each run date's current load; the declared schema keeps an empty source readable."""
    current = (
        spark.read.schema(LOADS_SCHEMA).parquet(f"{dest}/_loads").where(F.col("source") == source)
        .groupBy("run_date").agg(F.max("load").alias("load"))
    )
    stored = T.StructType([f for f in schema.fields if f.name != "load"]).add("load", "string")
    columns = [f.name for f in schema.fields if f.name != "load"]
    return spark.read.schema(stored).parquet(f"{dest}/{source}").join(current, ["load", "run_date"]).select(*columns)


def append_to_log(rows: DataFrame, dest: str, name: str, run_dates: Sequence, *order: str) -> None:
    """Replace these run dates of the log ``name`` under ``dest`` with ``rows``, which carry their run_date."""
    load = _new_load()
    _append_load(rows, dest, name, load, order)
    _record_load(rows.sparkSession, dest, load, run_dates, [name])


def read_log(spark: SparkSession, dest: str, name: str, schema: T.StructType) -> DataFrame:
    """The current rows of a log written by :func:`append_to_log`; ``schema`` is that of its rows."""
    return _read_current(spark, dest, name, schema)


def logged_dates(spark: SparkSession, dest: str, name: str) -> dict[_dt.date, str]:
    """The run dates of the log ``name`` under ``dest`` and the current load of each: one row per delivery day."""
    try:
        loads = spark.read.schema(LOADS_SCHEMA).parquet(f"{dest}/_loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    current = loads.where(F.col("source") == name).groupBy("run_date").agg(F.max("load").alias("load"))
    return {row.run_date: row.load for row in current.collect()}


def _new_load() -> str:
    """An id that sorts after those of earlier loads."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _of_dates(feed: DataFrame, run_dates: Sequence | None) -> tuple[DataFrame, list]:
    """The feed's lines of these run dates (all when None), and the dates: one value per delivery day."""
    if run_dates is None:
        return feed, [r[0] for r in feed.select("run_date").distinct().collect()]
    dates = [_as_date(d) for d in run_dates]
    return feed.where(F.col("run_date").isin(*dates)), dates


def load_feed(feed: DataFrame, dest: str, run_dates: Sequence | None = None,
              sources: Sequence[str] | None = None) -> None:
    """Conform and write the retail files of ``run_dates`` (all dates when None).

    The rows, rejects and audit of each run date are replaced as a whole and no other
    date changes. The feed is parsed once and kept for the writes of the sources and of
    the rejects. ``sources`` limits the load to some sources (rejects and audit then stay).
    """
    spark, load = feed.sparkSession, _new_load()
    feed, dates = _of_dates(feed, run_dates)
    chosen = list(sources) if sources is not None else list(fd.RETAIL_SOURCES)
    parsed = fd.parsed_lines(feed, chosen).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for source in chosen:
            _append_load(fd.valid_rows(parsed, source, parsed=True), dest, source, load, ("file_name", "line_no"))
        if sources is None:
            _append_load(fd.rejects(parsed, parsed=True), dest, "_rejects", load, ("file_name", "line_no"))
            _append_load(load_audit(feed, parsed=parsed), dest, "_audit", load, ("file_name",))
            chosen += ["_rejects", "_audit"]
        _record_load(spark, dest, load, dates, chosen)
    finally:
        parsed.unpersist()


AUDIT_SCHEMA = (
    "file_name string, run_date date, source string, data_lines bigint, loaded bigint, rejected bigint, "
    "received_at timestamp_ntz, copies bigint"
)


def read_audit(spark: SparkSession, dest: str) -> DataFrame:
    """The per-file audit recorded by the current loads under ``dest``."""
    return _read_current(spark, dest, "_audit", T.StructType.fromDDL(AUDIT_SCHEMA))


def read_rejects(spark: SparkSession, dest: str) -> DataFrame:
    """The lines that the current loads under ``dest`` rejected, with the reason."""
    lines = spark.createDataFrame([], "file_name string, line_no int, run_date date, received_at timestamp_ntz, line string")
    return _read_current(spark, dest, "_rejects", fd.rejects(lines).schema)


def load_hotel_feed(feed: DataFrame, dest: str, run_dates: Sequence | None = None) -> None:
    """Write the typed rows of the hotel files as dated partitions of ``<dest>/hotels``."""
    load = _new_load()
    feed, dates = _of_dates(feed, run_dates)
    _append_load(fd.booking_file_rows(feed), dest, "hotels", load, ("file_name", "line_no"))
    _record_load(feed.sparkSession, dest, load, dates, ["hotels"])


def read_hotel_snapshot(feed: DataFrame, dest: str) -> DataFrame:
    """The hotel rows of the current loads under ``dest``, typed as those of ``feed``."""
    return _read_current(feed.sparkSession, dest, "hotels", fd.booking_file_rows(feed).schema)


def load_run_date(feed: DataFrame, dest: str, run_date) -> None:
    """Load one run date: the entry point a daily schedule calls."""
    load_feed(feed, dest, [run_date])


def read_snapshot(spark: SparkSession, dest: str, source: str) -> DataFrame:
    """The typed snapshot of one source, as last loaded for each run date."""
    return _read_current(spark, dest, source, fd.snapshot_schema(source))


def loaded_lines(spark: SparkSession, dest: str) -> DataFrame:
    """One row per loaded line of every source snapshot under ``dest``."""
    parts = [read_snapshot(spark, dest, s).select(*LOAD_COLUMNS) for s in fd.RETAIL_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(feed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per retail file: data lines of the counted copy, loaded and rejected counts, copies.

    Every file appears, including one whose counted copy holds no data lines. ``parsed``
    may pass the already parsed lines of ``feed`` (from :func:`feed.parsed_lines`).
    """
    retail = feed.where(fd.source_of(F.col("file_name")).isin(*fd.RETAIL_SOURCES))
    files = fd.latest_copies(retail).groupBy("file_name").agg(
        F.first("run_date").alias("run_date"),
        fd.source_of(F.first("file_name")).alias("source"),
        F.max("received_at").alias("received_at"),
    )
    checked = fd.checked_lines(parsed, parsed=True) if parsed is not None else fd.checked_lines(feed)
    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("failure").isNull()).alias("loaded"),
        F.count_if(F.col("failure").isNotNull()).alias("rejected"),
    )
    copies = retail.groupBy("file_name").agg(F.count_distinct("received_at").alias("copies"))
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "file_name", "left").join(copies, "file_name").select(
        "file_name", "run_date", "source",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("loaded", zero).alias("loaded"),
        F.coalesce("rejected", zero).alias("rejected"),
        "received_at", "copies",
    )


# --- merges by key ----------------------------------------------------------------

ORDER_KEYS = ["run_date", "received_at", "line_no"]


def latest_by_key(updates: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ORDER_KEYS) -> DataFrame:
    """The latest update per key under ``order`` (later run date, then delivery, then line).

    One aggregate per key (the maximum of a struct led by the ordering columns), so a
    key updated by a third of all lines is reduced map-side before any shuffle.
    """
    best = updates.groupBy(key).agg(F.max(F.struct(*order, *[c for c in columns if c != key])).alias("u"))
    return best.select(key, *[F.col(f"u.{c}").alias(c) for c in columns if c != key]).select(*columns)


def replace_by_key(base: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Base rows whose key has no update, plus every update: an upsert that replaces whole rows."""
    return base.join(latest.select(key), key, "left_anti").unionByName(latest.select(*base.columns))


def merged_table(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    return replace_by_key(base, latest_by_key(updates, key, base.columns), key)


def state_as_of(base: DataFrame, changes: DataFrame, key: str, as_of=None) -> DataFrame:
    """The table after merging every change with run_date up to ``as_of`` (all when None).

    Reading the change log with a run_date bound prunes later partitions, so the
    state of a date never changes when later dates are loaded.
    """
    if as_of is not None:
        changes = changes.where(F.col("run_date") <= F.lit(_as_date(as_of)))
    return merged_table(base, changes, key)


def store_state(spark: SparkSession, state: DataFrame, dest: str, as_of) -> DataFrame:
    """Write ``state`` as the snapshot of ``as_of`` under ``dest``, in place of an earlier one, and read it back."""
    d, load = _as_date(as_of), _new_load()
    dated = state.withColumns({"load": F.lit(load), "as_of": F.lit(d)})
    dated.write.mode("append").partitionBy("load", "as_of").parquet(f"{dest}/state")
    _record_load(spark, dest, load, [d], ["state"])
    return read_as_of(spark, dest, d, state.schema)


def stored_dates(spark: SparkSession, dest: str) -> dict[_dt.date, str]:
    """The dates with a snapshot under ``dest`` and the current load of each."""
    return logged_dates(spark, dest, "state")


def latest_run_date(changes: DataFrame):
    """The newest run date in a change log (one value), or None when it is empty."""
    return changes.agg(F.max("run_date")).first()[0]


def read_as_of(spark: SparkSession, dest: str, as_of, schema: T.StructType | None = None) -> DataFrame:
    """A stored snapshot: the table as it stood after run date ``as_of``, which ends its columns.

    ``schema`` declares the table's columns, which keeps an empty snapshot readable.
    """
    load = stored_dates(spark, dest)[_as_date(as_of)]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields]).add("load", "string").add("as_of", "date"))
    return reader.parquet(f"{dest}/state").where(F.col("load") == load).drop("load")


def _as_date(d):
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d
