"""Source mixing: targets against a plain loop, rates against their constraints."""

import pytest

from graphmill.llm.source_mix import MAX_COPIES, WEIGHTS, mix_sources, take_mix

DOCS = "doc_id bigint, text string, source string, target string"


def plain_targets(sizes):
    """Share by weight; cut at the limit and share the excess again, until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = [s for s in open_ if weight[s] * level > MAX_COPIES * sizes[s]]
        if not above:
            return target | {s: weight[s] * level for s in open_}
        for s in above:
            target[s] = float(MAX_COPIES * sizes[s])
            left -= target[s]
            open_.remove(s)
    return target


def documents(spark):
    rows = [(i, " ".join(["w"] * (i * 37 % 200)), f"s{i % 5}", "x") for i in range(900)]
    rows += [(1000 + i, "small source " * 3, "Z", "x") for i in range(4)] + [(2000, None, None, "x"), (2001, "a b", None, "x")]
    return spark.createDataFrame(rows + rows[:3], DOCS)


def test_mix_meets_its_targets(spark):
    rows = mix_sources(documents(spark)).collect()
    assert len(rows) == 909
    sizes, taken, longest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        assert 0 <= r.taken <= MAX_COPIES * r.size
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s, t in want.items():
        assert abs(taken[s] - t) <= longest[s]


def test_reruns_and_other_partitions_agree(spark):
    docs = documents(spark)
    first = sorted(map(tuple, mix_sources(docs).collect()), key=str)
    assert first == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)


def test_taking_the_mix_repeats_rows(spark):
    docs = documents(spark)
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in mix_sources(docs).collect())


def test_empty_and_wordless_tables(spark):
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, "a", "")], DOCS)).collect()] == [0]
