"""Whom to follow, and whom to choose: accounts ranked by the people around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from graphmill.operators.matrix import inner_fanout, skew_join
from graphmill.sources.sinks import number_lines
from graphmill.sources.stage import fresh_folder, save_stage, stored

#: Pairs of a follower and a suggestion from which an account in between counts as a hub.
HUB_PAIRS = 1_000_000


def _follows(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` without self-loops, stored."""
    return stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "follows")


def recommendations(edges: DataFrame, k: int = 10, hub_pairs: int = HUB_PAIRS) -> DataFrame:
    """``(vid, rank, suggested, shared)``: the ``k`` accounts that most of those whom ``vid`` follows do follow.

    ``shared`` counts the accounts in between.  Accounts that ``vid`` follows
    already and ``vid`` itself are left out; ties go to the smaller id.

    A hub, followed by many and following many, would bring all its followers
    together with all whom it follows.  But those who follow the same hubs get
    the same from them.  So what hubs suggest is ranked once for each such
    group, and a follower takes from its start: as many as are asked for, and
    one more for each account on the list that is known or was met otherwise.
    """
    follows = _follows(edges)
    first = follows.select(F.col("src").alias("vid"), F.col("dst").alias("between"))
    second = follows.select(F.col("src").alias("between"), F.col("dst").alias("suggested"))
    hubs = stored(inner_fanout(first, second, "between", "between").where(F.col("products") > hub_pairs).select(
        F.col("k").alias("between")), "hubs")
    met = skew_join(first.join(hubs, "between", "left_anti"), second, "between", "between", ["vid"], ["suggested"])
    known = follows.select(F.col("src").alias("vid"), F.col("dst").alias("suggested"))
    if hubs.isEmpty():
        found = _met_or_known(met, known)
    else:
        followers = first.join(hubs, "between").groupBy("vid").agg(F.sort_array(F.collect_list("between")).alias("hubs"))
        found = _with_hubs(met, known, stored(followers, "hub-followers"), second, k)
    order = Window.partitionBy("vid").orderBy(F.desc("shared"), "suggested")
    return found.where(~F.col("known")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("vid", "rank", "suggested", "shared")


def _met_or_known(met: DataFrame, known: DataFrame) -> DataFrame:
    """``(vid, suggested, shared, known)``: how often each pair met, and whether it is no suggestion."""
    pairs = met.where(F.col("vid") != F.col("suggested")).select("vid", "suggested", F.lit(1).alias("n"), F.lit(False).alias("known"))
    return pairs.unionAll(known.select("vid", "suggested", F.lit(0), F.lit(True))).groupBy("vid", "suggested").agg(
        F.sum("n").alias("shared"), F.max("known").alias("known"))


def _with_hubs(met: DataFrame, known: DataFrame, followers: DataFrame, second: DataFrame, k: int) -> DataFrame:
    """As :func:`_met_or_known`, with the first ``k`` or more suggestions that ``followers`` get from their ``hubs``."""
    groups = stored(followers.groupBy("hubs").agg(F.min("vid").alias("group")), "hub-groups")
    members = stored(followers.join(groups, "hubs").select("vid", "group"), "hub-group-members")
    of_hubs = skew_join(groups.select("group", F.explode("hubs").alias("between")), second, "between", "between", ["group"], ["suggested"])
    counted = of_hubs.groupBy("group", "suggested").agg((-F.count("*")).alias("less"))
    lines = stored(number_lines(counted, ["group", "less", "suggested"], F.struct("group", "suggested", (-F.col("less")).alias("by_hubs"))).select(
        "line_no", "line.*"), "hub-suggestions")
    begins = stored(lines.groupBy("group").agg(F.min("line_no").alias("begin")), "hub-suggestions-begin")

    pairs = stored(_met_or_known(met, known.unionAll(members.select("vid", "vid"))), "met-pairs")
    others = pairs.join(members, "vid", "left_anti")
    own = stored(pairs.join(members, "vid").join(lines, ["group", "suggested"], "left"), "met-pairs-of-followers")
    passed = own.groupBy("vid", "group").agg(F.count("line_no").alias("passed"))
    taken = passed.join(begins, "group").select(
        "vid", "group", F.explode(F.sequence("begin", F.col("begin") + F.col("passed") + (k - 1))).alias("line_no"))
    new = taken.join(lines, ["group", "line_no"]).join(own.select("vid", "line_no"), ["vid", "line_no"], "left_anti")
    return others.unionByName(own.select("vid", "suggested", (F.col("shared") + F.coalesce("by_hubs", F.lit(0))).alias("shared"), "known")).unionByName(
        new.select("vid", "suggested", F.col("by_hubs").alias("shared"), F.lit(False).alias("known")))


def joint_reach(edges: DataFrame, picks: int = 10) -> DataFrame:
    """``(rank, vid, followers, added, reached)``: accounts that together reach most different followers.

    One account is picked after another, each with the most followers who
    follow none of the earlier picks, ties to the smaller id.  This greedy
    choice reaches at least 63 % of what the best choice would.  It ends early
    when no account adds a follower.  After each pick all follows of the
    accounts just reached drop out, so the table shrinks from pick to pick.
    """
    spark = edges.sparkSession
    follows = _follows(edges)
    folder, left, found, reached = fresh_folder(spark, "reach"), follows, [], 0
    while len(found) < picks:
        best = left.groupBy("dst").agg(F.count(F.lit(1)).alias("added")).orderBy(F.desc("added"), "dst").limit(1).collect()
        if not best:
            break
        vid, added = best[0]
        reached += added
        followers = follows.where(F.col("dst") == vid)
        found.append(Row(len(found) + 1, vid, followers.count(), added, reached))
        new = stored(left.where(F.col("dst") == vid).select("src"), "reached")
        left = save_stage(left.join(new, "src", "left_anti"), f"{folder}/{len(found)}")
    return spark.createDataFrame(found, "rank int, vid bigint, followers bigint, added bigint, reached bigint")
