"""Incremental batch maintenance of the clean edge table and the out-degree table.

Batches are the UTC load dates of the log, merged in date order.  Every merge
is restartable and never rewrites what an earlier merge committed:

* The clean event table is one Parquet dataset partitioned by ``batch`` and
  ``attempt``.  A batch's partition holds the events first delivered in it:
  the batch's earliest delivery per event, minus events already stored.  The
  lookup of stored events reads only earlier batches whose ``event_id`` range
  overlaps this batch's (all ranges come from one aggregate up front), and
  within them only the overlapping ids, which Parquet row-group statistics
  turn into skipped data because each partition is written sorted by
  ``event_id``; so a day's merge costs the same however long the history.  An attempt counts once its
  commit marker exists; a batch with a committed attempt is never written again.
* The out-degree table is a series of complete versions, one per batch: the
  previous version merged by ``vid`` with the counts of that batch's new events.
* A manifest of marker files records merged batches; a rerun skips them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.plans.inputs import edge_events, output_folder
from graphmill.sources.stage import is_complete, list_files, list_folders, touch
from graphmill.sources.tables import utc_day

EVENT_SCHEMA = (
    "event_id bigint, src bigint, dst bigint, event_time timestamp, loaded_at timestamp, "
    "batch string, attempt string"
)
DEGREE_SCHEMA = "vid bigint, degree bigint, last_event_time timestamp"


def load_batches(events: DataFrame) -> dict[str, tuple[int, int]]:
    """``{load date: (min event_id, max event_id)}`` of a log, one entry per UTC day.

    One row per day reaches the driver, so the size is the number of days.
    """
    days = events.groupBy(F.date_format(utc_day("loaded_at"), "yyyy-MM-dd").alias("d")).agg(
        F.min("event_id").alias("lo"), F.max("event_id").alias("hi")
    )
    return {r.d: (r.lo, r.hi) for r in sorted(days.collect())}


def batch_rows(events: DataFrame, day: str) -> DataFrame:
    """Rows of the log loaded on UTC date ``day``.

    A range on ``loaded_at`` rather than a date function of it, so the filter
    reaches the Parquet scan: the log is stored in load order, and row groups
    of other days are skipped by their statistics instead of being re-read for
    every batch.
    """
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return events.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))


class EventTable:
    """The clean event table under ``folder``: committed attempts, one per merged batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.committed: dict[str, str] = {}
        for name in list_folders(spark, folder):
            if not name.startswith("batch="):
                continue
            day = name[len("batch="):]
            for attempt in list_folders(spark, f"{folder}/{name}"):
                if is_complete(spark, f"{folder}/{name}/{attempt}"):
                    self.committed.setdefault(day, attempt[len("attempt="):])

    def read(self, before: str | None = None, days: list[str] | None = None) -> DataFrame | None:
        """Committed events, of batches before ``before`` and/or among ``days`` if given."""
        chosen = [
            d for d in sorted(self.committed)
            if (before is None or d < before) and (days is None or d in days)
        ]
        if not chosen:
            return None
        if days is None:
            table = self.spark.read.schema(EVENT_SCHEMA).parquet(self.folder)
            attempts = [self.committed[d] for d in chosen]
            return table.where(F.col("batch").isin(chosen) & F.col("attempt").isin(attempts))
        paths = [f"{self.folder}/batch={d}/attempt={self.committed[d]}" for d in chosen]
        return self.spark.read.schema(EVENT_SCHEMA).option("basePath", self.folder).parquet(*paths)

    def merge(self, batch: DataFrame, day: str, id_range: tuple[int, int] | None = None,
              ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
        """Insert the events of ``batch`` that are not stored yet; returns the batch's new events.

        ``ranges`` maps load days to the ``event_id`` range of their rows; with
        it, only earlier batches whose range overlaps this batch's are read to
        find events already stored, so the lookup does not grow with history.
        """
        if day not in self.committed:
            first = batch.groupBy("event_id").agg(
                F.min_by("src", "loaded_at").alias("src"),
                F.min_by("dst", "loaded_at").alias("dst"),
                F.min_by("event_time", "loaded_at").alias("event_time"),
                F.min("loaded_at").alias("loaded_at"),
            )
            lo, hi = id_range or batch.agg(F.min("event_id"), F.max("event_id")).first()
            days = None
            if ranges is not None and lo is not None:
                days = [
                    d for d in self.committed
                    if d not in ranges or (ranges[d][0] <= hi and ranges[d][1] >= lo)
                ]
            stored = self.read(before=day, days=days)
            if stored is not None:
                if lo is not None:
                    seen = stored.where(F.col("event_id").between(lo, hi)).select("event_id")
                    first = first.join(seen, "event_id", "left_anti")
            attempt = uuid.uuid4().hex[:12]
            path = f"{self.folder}/batch={day}/attempt={attempt}"
            first.sortWithinPartitions("event_id").write.mode("errorifexists").parquet(path)
            self.committed[day] = attempt
        return self.read_batch(day)

    def read_batch(self, day: str) -> DataFrame:
        path = f"{self.folder}/batch={day}/attempt={self.committed[day]}"
        return self.spark.read.schema(EVENT_SCHEMA.rsplit(", batch", 1)[0]).parquet(path)


def merged_batches(spark: SparkSession, table_dir: str) -> set[str]:
    """Batches recorded as merged under ``table_dir``."""
    return set(list_files(spark, f"{table_dir}/merged"))


def _record(spark: SparkSession, table_dir: str, day: str) -> None:
    touch(spark, f"{table_dir}/merged/{day}")


def dedupe_edge_events(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every load day of ``edge_events`` into the clean table; returns the table."""
    table_dir = output_folder(spark, "clean_events", table_dir)
    events = edge_events(spark, data_dir)
    table = EventTable(spark, f"{table_dir}/events")
    done = merged_batches(spark, table_dir)
    ranges = load_batches(events)
    for day, id_range in ranges.items():
        if day in done:
            continue
        table.merge(batch_rows(events, day), day, id_range, ranges)
        _record(spark, table_dir, day)
    stored = table.read()
    if stored is None:
        return spark.createDataFrame([], EVENT_SCHEMA.rsplit(", batch", 1)[0])
    return stored.select("event_id", "src", "dst", "event_time", "loaded_at")


def upsert_degrees(previous: DataFrame | None, new_events: DataFrame) -> DataFrame:
    """``(vid, degree, last_event_time)``: ``previous`` merged with the counts of ``new_events``."""
    inc = new_events.where(F.col("dst").isNotNull()).groupBy(F.col("src").alias("vid")).agg(
        F.count(F.lit(1)).alias("d"), F.max("event_time").alias("t")
    )
    if previous is None:
        return inc.select("vid", F.col("d").alias("degree"), F.col("t").alias("last_event_time"))
    return previous.join(inc, "vid", "full_outer").select(
        "vid",
        (F.coalesce("degree", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("degree"),
        F.greatest("last_event_time", "t").alias("last_event_time"),
    )


def _degree_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name in list_folders(spark, folder):
        if name.startswith("v=") and is_complete(spark, f"{folder}/{name}"):
            found.setdefault(name[2:12], f"{folder}/{name}")
    return found


def incremental_out_degree(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge each load day into the clean events and the out-degree table; returns the degrees."""
    table_dir = output_folder(spark, "incremental_degrees", table_dir)
    events = edge_events(spark, data_dir)
    table = EventTable(spark, f"{table_dir}/events")
    versions = _degree_versions(spark, f"{table_dir}/degrees")
    done = merged_batches(spark, table_dir)
    ranges = load_batches(events)
    for day, id_range in ranges.items():
        if day in done:
            continue
        new = table.merge(batch_rows(events, day), day, id_range, ranges)
        if day not in versions:
            earlier = [d for d in versions if d < day]
            previous = spark.read.schema(DEGREE_SCHEMA).parquet(versions[max(earlier)]) if earlier else None
            path = f"{table_dir}/degrees/v={day}-{uuid.uuid4().hex[:8]}"
            upsert_degrees(previous, new).write.mode("errorifexists").parquet(path)
            versions[day] = path
        _record(spark, table_dir, day)
    if not versions:
        return spark.createDataFrame([], DEGREE_SCHEMA)
    return spark.read.schema(DEGREE_SCHEMA).parquet(versions[max(versions)])
