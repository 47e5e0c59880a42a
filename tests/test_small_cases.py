"""Small worked examples of the degree, component and matrix programs, from text lines."""

from __future__ import annotations

import glob
import os

import pytest

from graphmill.operators import components as cc
from graphmill.operators import degree
from graphmill.operators import matrix as mx
from graphmill.operators import validation
from graphmill.sources import sinks, text


def _lines(spark, lines):
    return spark.createDataFrame([(k, s) for k, s in enumerate(lines)], "line_id bigint, line string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "lines,degrees,histogram",
    [
        (["1,2", "1,3", "5,3", "2,1", "2,3"], [(1, 2), (2, 2), (5, 1)], [(1, 1), (2, 2)]),
        (["1,2", "1,2", "1,1"], [(1, 3)], [(3, 1)]),
        (["-1,0", "9223372036854775807,0"], [(-1, 1), (9223372036854775807, 1)], [(1, 2)]),
    ],
    ids=["sample", "repeats-and-self-loop", "extreme-ids"],
)
def test_degrees(spark, lines, degrees, histogram):
    edges = text.strict_rows(_lines(spark, lines), text.EDGE)
    assert _rows(degree.out_degree(edges)) == degrees
    assert _rows(degree.degree_report(edges)) == histogram


SAMPLE = "3,2,1 / 2,4,3 / 1,3,4,6 / 5,6 / 6,5,7,1 / 0,8,9 / 4,2,1 / 8,0 / 9,0 / 7,6"


@pytest.mark.parametrize(
    "lines,five,converged",
    [
        (SAMPLE, [(0, 3), (1, 7)], [(0, 3), (1, 7)]),
        ("0,1 / 1,0,2 / 2,1,3 / 3,2,4 / 4,3,5 / 5,4", [(0, 6)], [(0, 6)]),
        ("0,1 / 1,0,2 / 2,1,3 / 3,2,4 / 4,3,5 / 5,4,6 / 6,5,7 / 7,6", [(0, 6), (1, 1), (2, 1)], [(0, 8)]),
        ("10 / 11,10", [(10, 1), (11, 1)], [(10, 2)]),
        ("5,1", [(5, 2)], [(1, 2)]),
        ("7 / 8,8", [(7, 1), (8, 1)], [(7, 1), (8, 1)]),
        ("0,5 / 5,6 / 5,7 / 6 / 7", [(0, 4)], [(0, 4)]),
    ],
    ids=["sample", "five-hops", "seven-hops", "one-way", "undeclared", "isolated", "split-list"],
)
def test_components(spark, lines, five, converged):
    adj = text.strict_rows(_lines(spark, lines.split(" / ")), text.ADJACENCY)
    assert _rows(cc.component_report(adj, rounds=5)) == five
    assert _rows(cc.component_report(adj)) == converged


def test_sample_labels_per_round(spark):
    adj = text.strict_rows(_lines(spark, SAMPLE.split(" / ")), text.ADJACENCY)
    one = dict(cc.bounded_components(adj, 1).collect())
    two = dict(cc.bounded_components(adj, 2).collect())
    assert [one[v] for v in range(10)] == [0, 1, 2, 1, 1, 5, 1, 6, 0, 0]
    assert [two[v] for v in range(10)] == [0, 1, 1, 1, 1, 1, 1, 1, 0, 0]


def _matrix(spark, triples):
    rows = text.strict_rows(_lines(spark, triples.split(" / ")), text.MATRIX)
    return rows


@pytest.mark.parametrize(
    "m,n,product",
    [
        ("34,33,88.4 / 43,44,-89.1", "43,41,34.32 / 12,32,-89.0", []),
        ("0,0,1 / 0,1,2 / 1,0,3 / 1,1,4", "0,0,5 / 0,1,6 / 1,0,7 / 1,1,8",
         [(0, 0, 19.0), (0, 1, 22.0), (1, 0, 43.0), (1, 1, 50.0)]),
        ("0,0,1 / 0,0,2", "0,0,4", [(0, 0, 12.0)]),
        ("0,0,1 / 0,1,-1", "0,0,2 / 1,0,2", [(0, 0, 0.0)]),
        ("10,0,1 / 2,0,2 / -1,0,3", "0,1,3", [(-1, 1, 9.0), (2, 1, 6.0), (10, 1, 3.0)]),
    ],
    ids=["sample", "dense", "repeated", "cancelling", "negative-index"],
)
def test_matrix_products(spark, m, n, product):
    assert _rows(mx.sparse_matmul(_matrix(spark, m), _matrix(spark, n))) == product


def test_matrix_text_sink_writes_numeric_row_major_order(spark, scratch_dir):
    c = mx.sparse_matmul(_matrix(spark, "10,0,1 / 2,0,2 / -1,0,3"), _matrix(spark, "0,1,3"))
    sinks.write_matrix_text(c, f"{scratch_dir}/out", single_file=True)
    (part,) = glob.glob(os.path.join(scratch_dir, "out", "part-*"))
    with open(part) as f:
        assert f.read() == "-1 1\t9.0\n2 1\t6.0\n10 1\t3.0\n"


def test_lateness_days_are_utc_in_any_session(spark):
    """A load shortly after midnight UTC belongs to that day, also where it is still the evening before."""
    events = spark.sql(
        "SELECT 1L event_id, 2L src, 3L dst, timestamp_seconds(1777593600) event_time, timestamp_seconds(1777597200) loaded_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(validation.lateness_by_day(events).first().load_date) == "2026-05-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_empty_log_has_no_rows(spark):
    schema = "event_id bigint, src bigint, dst bigint, event_time timestamp, loaded_at timestamp"
    assert validation.edge_log_summary(spark.createDataFrame([], schema)).first().asDict() == dict.fromkeys(
        ("rows", "events", "null_dst", "edges", "pairs", "vertices", "sources", "self_loops"), 0)
