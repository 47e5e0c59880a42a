"""Strict and splitting readers for the three text formats, on hand-made lines."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from graphmill.sources import text

EDGE_CASES = [
    ("1,2", (1, 2)),
    (" 3 , 4 ", (3, 4)),
    ("\t5,\t6", (5, 6)),
    (",7,8", (7, 8)),
    ("9,10,", (9, 10)),
    ("11,12,2026-05-01T00:00:00", (11, 12)),
    ("+13,-1", (13, -1)),
    ("9223372036854775807,-9223372036854775808", (9223372036854775807, -9223372036854775808)),
    ("", None),
    ("src,dst", None),
    ("1", None),
    ("1,", None),
    ("1,2.0", None),
    ("1;2", None),
    ("1,x2", None),
    ("1,,2", None),
    ("0x1f,2", None),
    ("1,2e0", None),
    ("9223372036854775808,1", None),
    (",,", None),
]


def _lines(spark, rows):
    return spark.createDataFrame(
        [(k, line) for k, (line, _) in enumerate(rows)], "line_id bigint, line string"
    )


def test_edge_lines_split_into_valid_and_quarantined(spark):
    lines = _lines(spark, EDGE_CASES)
    good = sorted(tuple(r) for r in text.valid_rows(lines, text.EDGE).collect())
    assert good == sorted(v for _, v in EDGE_CASES if v is not None)
    bad = sorted(r.line for r in text.invalid_lines(lines, text.EDGE).collect())
    assert bad == sorted(line for line, v in EDGE_CASES if v is None)


def test_strict_edge_read_fails_quoting_a_bad_line_even_if_only_src_is_used(spark):
    lines = _lines(spark, [("1,2", 0), ("1,x2", 0)])
    with pytest.raises(PySparkException) as info:
        text.strict_rows(lines, text.EDGE).select("src").collect()
    assert "malformed line in edge list (line_id 1): 1,x2" in str(info.value)
    with pytest.raises(text.MalformedLineError):
        text.raise_malformed(info.value)


def test_adjacency_lines(spark):
    rows = [
        ("1,2,3", (1, [2, 3])),
        ("4", (4, [])),
        ("5, 6,", (5, [6])),
        ("7,7,8,8", (7, [7, 8, 8])),
        ("", None),
        ("1,,2", None),
        ("1,2,,", None),
        ("n/a", None),
        ("1,2#cut", None),
    ]
    lines = _lines(spark, rows)
    good = sorted((r.vid, list(r.adjacent)) for r in text.valid_rows(lines, text.ADJACENCY).collect())
    assert good == sorted((v[0], v[1]) for _, v in rows if v is not None)
    assert text.invalid_lines(lines, text.ADJACENCY).count() == 5


def test_matrix_lines(spark):
    rows = [
        ("0,1,2.5", (0, 1, 2.5)),
        ("1,0,2.500e+00", (1, 0, 2.5)),
        ("-2,3,4", (-2, 3, 4.0)),
        ("1,1,-0.0", (1, 1, -0.0)),
        ("2,2,Infinity", (2, 2, float("inf"))),
        ("2,3,-Infinity", (2, 3, float("-inf"))),
        ("3, 3, 1.0, note", (3, 3, 1.0)),
        ("1,2", None),
        ("0.5,1,1", None),
        ("1,2,x1", None),
        ("i,j,value", None),
        ("1,2,0,5", (1, 2, 0.0)),
        ("1,2,1,5x", (1, 2, 1.0)),
        ("", None),
    ]
    lines = _lines(spark, rows)
    good = sorted(tuple(r) for r in text.valid_rows(lines, text.MATRIX).collect())
    assert good == sorted(v for _, v in rows if v is not None)
    nan = _lines(spark, [("4,4,NaN", 0)])
    (row,) = text.valid_rows(nan, text.MATRIX).collect()
    assert row.value != row.value


def test_read_edge_list_from_text_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edges.txt")
    with open(path, "w") as f:
        f.write("1,2\n2,3\n3,1\n")
    assert sorted(tuple(r) for r in text.read_edge_list(spark, path).collect()) == [(1, 2), (2, 3), (3, 1)]
    with open(os.path.join(scratch_dir, "more.txt"), "w") as f:
        f.write("src,dst\n")
    with pytest.raises(PySparkException):
        text.read_edge_list(spark, scratch_dir).collect()


def test_split_lines_writes_both_tables_and_refuses_to_overwrite(spark, scratch_dir):
    lines = _lines(spark, EDGE_CASES)
    clean, bad = text.split_lines(lines, text.EDGE, f"{scratch_dir}/clean", f"{scratch_dir}/bad")
    assert clean.count() + bad.count() == len(EDGE_CASES)
    assert set(bad.columns) == {"line_id", "line"}
    with pytest.raises(PySparkException):
        text.split_lines(lines, text.EDGE, f"{scratch_dir}/clean", f"{scratch_dir}/bad2")
