"""Line deduplication against edit distances between all pairs of lines."""

import random

import pytest

from graphmill.llm import line_dedup
from graphmill.llm.line_dedup import dedupe_lines

DOCS = "doc_id bigint, text string, removed_lines string, size string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(rows, edits, min_chars):
    """Every line against all that came before it."""
    seen, out = [], {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            if len(line) >= min_chars:
                repeated = any(abs(len(s) - len(line)) <= edits and distance(s, line) <= edits for s in seen)
                seen.append(line)
                if repeated:
                    continue
            elif line.strip() and line in kept:
                continue
            kept.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "é", "xy"[: rng.randrange(3)]]) + line[at + rng.randrange(2):]
    return line


@pytest.mark.parametrize("edits, pairs_per_entry", [(1, 2), (2, 0), (2, 2), (3, 0)])
def test_matches_all_pairs(spark, monkeypatch, edits, pairs_per_entry):
    monkeypatch.setattr(line_dedup, "PAIRS_PER_ENTRY", pairs_per_entry)
    rng = random.Random(edits)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(8, 40))) for _ in range(25)]
    rows = [(i, "\n".join(edited(rng, rng.choice(base), rng.randrange(4)) for _ in range(rng.randrange(1, 6))), "x", "x") for i in range(60)]
    rows += [(100, None, "x", "x"), (101, "", "x", "x"), (102, "\n\n", "x", "x"), (103, "z" * 50_000, "x", "x"), (104, "z" * 50_001 + "\n", "x", "x")]
    got = dedupe_lines(spark.createDataFrame(rows, DOCS), edits, 8)
    assert got.columns == ["doc_id", "text", "size", "removed_lines"]
    want = plain([r for r in rows if r[0] < 103], edits, 8) | {103: "z" * 50_000, 104: ""}
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_repeated_rows_and_ids(spark):
    line, other = "the same long line of words", "something else altogether, long"
    rows = [(1, line, "", ""), (1, line, "", ""), (2, f"{line}\n{other}", "", ""), (3, other, "", ""), (3, "short", "", "")]
    got = [(r.doc_id, r.text, r.removed_lines) for r in dedupe_lines(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(got) == [(1, line, 0), (1, line, 0), (2, other, 1), (3, "", 1), (3, "short", 0)]


def test_short_lines_go_only_within_a_text(spark):
    rows = [(1, "\n".join(["a short line", "", "other"] + ["a short line"] * 180 + ["", "a short lime"]), "", ""), (2, "a short line\nother", "", "")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in dedupe_lines(spark.createDataFrame(rows + rows[:1], DOCS)).collect()}
    assert got == {1: ("a short line\n\nother\n\na short lime", 180), 2: ("a short line\nother", 0)}


def test_rows_without_an_id_come_first(spark):
    rows = [(None, "the same long line of words", "", ""), (1, "the same long line of words", "", "")]
    got = {r.doc_id: r.text for r in dedupe_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {None: "the same long line of words", 1: ""}


def test_long_text(spark):
    """Thirty thousand lines in one text; splitting it once for each of them would take minutes."""
    lines = [f"{i * 7919 % 99991:05d} " * 5 for i in range(30_000)]
    rows = [(1, "\n".join(lines + lines[:3]), "", "")]
    got = dedupe_lines(spark.createDataFrame(rows, DOCS), 1).first()
    assert got.removed_lines >= 3 and got.text.startswith(lines[0])


def test_empty_table(spark):
    assert dedupe_lines(spark.createDataFrame([], DOCS)).count() == 0
