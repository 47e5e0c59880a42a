"""Streaming and incremental jobs agree with the batch computation over the same events.

The events are made up for the test: a few load days with repeated
deliveries (exact copies and later re-sends), null destinations, self-loops
and events that arrive hours after they happened.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from graphmill.operators import degree
from graphmill.sources.tables import follow_edges, kept_events
from graphmill.streaming import incremental

SCHEMA = "event_id bigint, src bigint, dst bigint, event_time timestamp, loaded_at timestamp"
T0 = dt.datetime(2026, 5, 1, 0, 0, 0)


def _event(eid, src, dst, minutes, late_minutes=1):
    t = T0 + dt.timedelta(minutes=minutes)
    return (eid, src, dst, t, t + dt.timedelta(minutes=late_minutes))


def _day_batches():
    day1 = [_event(k, k % 5, (k * 7) % 11, k * 10) for k in range(1, 40)]
    day1 += [_event(40, 3, 3, 400), _event(41, 2, None, 410), day1[0]]
    day2 = [_event(k, k % 4, (k * 3) % 13, 1440 + k * 5) for k in range(42, 80)]
    day2 += [(5, *day1[4][1:4], day1[4][4] + dt.timedelta(days=1))]  # re-sent a day later
    day2 += [_event(80, 9, 1, 1500, late_minutes=300)]  # five hours late
    day3 = [_event(k, 20 + k % 3, k % 6, 2880 + k * 5) for k in range(81, 100)]
    day3 += [day2[3], (43, *day2[1][1:4], day2[1][4] + dt.timedelta(hours=30))]
    return [day1, day2, day3]


def _write_files(spark, folder, batches):
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{k}")
        for name in os.listdir(f"{folder}/part{k}"):
            if name.endswith(".parquet"):
                os.replace(f"{folder}/part{k}/{name}", f"{folder}/events-{k}.parquet")


def _batch_degrees(spark, rows):
    events = spark.createDataFrame(rows, SCHEMA)
    return {r.vid: r.degree for r in degree.out_degree(follow_edges(events)).collect()}


def test_incremental_degrees_match_batch_and_rerun_is_a_no_op(spark, scratch_dir):
    rows = [r for b in _day_batches() for r in b]
    data = f"{scratch_dir}/data"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{data}/edge_events.parquet")
    table = f"{scratch_dir}/table"
    result = incremental.incremental_out_degree(spark, data, table)
    first = {r.vid: (r.degree, r.last_event_time) for r in result.collect()}
    events = spark.createDataFrame(rows, SCHEMA)
    want = follow_edges(events, with_time=True).groupBy(F.col("src").alias("vid")).agg(
        F.count(F.lit(1)).alias("degree"), F.max("event_time").alias("t")
    )
    assert first == {r.vid: (r.degree, r.t) for r in want.collect()}
    again = incremental.incremental_out_degree(spark, data, table)
    assert {r.vid: (r.degree, r.last_event_time) for r in again.collect()} == first


def test_incremental_dedupe_keeps_each_event_once_with_its_first_delivery(spark, scratch_dir):
    rows = [r for b in _day_batches() for r in b]
    data = f"{scratch_dir}/data"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data}/edge_events.parquet")
    got = incremental.dedupe_edge_events(spark, data, f"{scratch_dir}/table")
    want = kept_events(spark.createDataFrame(rows, SCHEMA))
    cols = ["event_id", "src", "dst", "event_time", "loaded_at"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    assert got.groupBy("event_id").count().where(F.col("count") > 1).isEmpty()
