"""The programs from text file to text file, run on small files, from Python and the command line."""

import os

import pytest

from graphmill.__main__ import main
from graphmill.plans import file_jobs
from graphmill.sources.text import MalformedLineError


def _file(folder, name, *lines):
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join(lines) + "\n")
    return f"{folder}/{name}"


def test_degrees(spark, scratch_dir):
    edges = _file(scratch_dir, "edges", "1,2", "1,3", "1,3", "2,2", "5,1")
    assert sorted(map(tuple, file_jobs.degree_file(spark, edges, f"{scratch_dir}/out").collect())) == [(1, 2), (3, 1)]
    with pytest.raises(FileExistsError):
        file_jobs.degree_file(spark, edges, f"{scratch_dir}/out")
    bad = _file(scratch_dir, "bad", "1,2", "1;3")
    with pytest.raises(MalformedLineError, match="1;3"):
        file_jobs.degree_file(spark, bad, f"{scratch_dir}/none")
    assert not os.path.exists(f"{scratch_dir}/none")


def test_components_and_products_from_the_command_line(spark, scratch_dir):
    lists = _file(scratch_dir, "lists", "1,2", "2,1,3", "3,2", "7")
    assert main(["components_file", lists, f"{scratch_dir}/sizes", f"{scratch_dir}/work"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch_dir}/sizes").collect()] == ["1\t3", "7\t1"]
    assert os.listdir(f"{scratch_dir}/work/rounds")
    m, n = _file(scratch_dir, "m", "0,0,2", "0,1,-1.5"), _file(scratch_dir, "n", "0,4,3", "1,4,4", "9,9,1")
    assert main(["matmul_file", m, n, f"{scratch_dir}/cells", f"{scratch_dir}/products"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch_dir}/cells").collect()] == ["0 4\t0.0"]
    assert main(["matmul_file", m]) == 2
