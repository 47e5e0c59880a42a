"""The text programs end to end: written files, refusal to overwrite, strict versus skip-bad."""

from __future__ import annotations

import glob
import os

import pytest

from graphmill.plans import text_jobs
from graphmill.sources.text import MalformedLineError

LINES = "line_id bigint, file string, line string"


def _folder(spark, root, tables):
    for name, rows in tables.items():
        schema = "line_id bigint, matrix string, line string" if name == "matrix_lines" else LINES
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _text(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            out += f.read().splitlines()
    return out


def _edge_rows(lines):
    return [(k, "f0", line) for k, line in enumerate(lines)]


def test_degree_report_writes_sorted_text_and_refuses_to_overwrite(spark, scratch_dir):
    lines = ["1,2", "1,3", "1,3", "2,1", "3,3", " 4 ,1", "5,1", "5,2", "5,3", "6,7,2026-05-01"] * 3
    data = _folder(spark, f"{scratch_dir}/data", {"edge_lines": _edge_rows(lines)})
    out = f"{scratch_dir}/out"
    hist = {r.degree: r.num_vertices for r in text_jobs.degree_report_from_text(spark, data, out).collect()}
    assert hist == {9: 2, 3: 4}
    assert _text(f"{out}/text") == ["3\t4", "9\t2"]
    with pytest.raises(FileExistsError):
        text_jobs.degree_report_from_text(spark, data, out)


def test_strict_degree_report_fails_and_writes_nothing(spark, scratch_dir):
    data = _folder(spark, f"{scratch_dir}/data", {"edge_lines": _edge_rows(["src,dst", "1,2", "1,3"])})
    out = f"{scratch_dir}/out"
    with pytest.raises(MalformedLineError, match="src,dst"):
        text_jobs.degree_report_from_text(spark, data, out)
    assert not os.path.exists(f"{out}/text")
    skipped = text_jobs.degree_report_skip_bad(spark, data, f"{scratch_dir}/skip")
    assert [tuple(r) for r in skipped.collect()] == [(2, 1)]
    assert [r.line for r in spark.read.parquet(f"{scratch_dir}/skip/quarantine").collect()] == ["src,dst"]


def test_component_reports_from_text(spark, scratch_dir):
    # a path 1-2-...-8 listed both ways (longer than five hops) and a separate pair
    lines = [f"{v},{v - 1},{v + 1}" for v in range(2, 8)] + ["1,2", "8,7", "20,21", "21,20", "30"]
    data = _folder(spark, f"{scratch_dir}/data", {"adjacency_lines": _edge_rows(lines)})
    true_sizes = text_jobs.component_report_from_text(spark, data, f"{scratch_dir}/true")
    assert sorted(tuple(r) for r in true_sizes.collect()) == [(1, 8), (20, 2), (30, 1)]
    assert _text(f"{scratch_dir}/true/text") == ["1\t8", "20\t2", "30\t1"]
    five = text_jobs.component_report_five_rounds_from_text(spark, data, f"{scratch_dir}/five")
    # after five rounds 7 and 8 still carry the smallest ids five hops away
    assert sorted(tuple(r) for r in five.collect()) == [(1, 6), (2, 1), (3, 1), (20, 2), (30, 1)]


def test_matrix_text_round_trip(spark, scratch_dir):
    rows = [
        (0, "M", "0,0,1.5"), (1, "M", "0,1,2"), (2, "M", "1,1,-0.25"), (3, "M", "1,0,2.500e+00"),
        (4, "N", "0,0,4"), (5, "N", "1,0,1e-4"), (6, "N", "1,2,3, note"), (7, "N", "0,2,12345678"),
    ]
    data = _folder(spark, f"{scratch_dir}/data", {"matrix_lines": rows})
    product = text_jobs.sparse_matmul_from_text(spark, data, f"{scratch_dir}/out")
    want = {(r.i, r.j): r.value for r in product.collect()}
    assert want[(0, 0)] == pytest.approx(6.0002)
    parsed = {}
    for line in _text(f"{scratch_dir}/out/text"):
        coords, value = line.split("\t")
        i, j = coords.split(" ")
        parsed[(int(i), int(j))] = float(value)
    assert parsed == want
    keys = [tuple(map(int, line.split("\t")[0].split(" "))) for line in _text(f"{scratch_dir}/out/text")]
    assert keys == sorted(keys)
