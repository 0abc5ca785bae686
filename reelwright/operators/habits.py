"""What votes say about items once the habits of the people who gave them are taken out."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.session import materialize

# Share of the first error at which the solution counts as found.
TOLERANCE = 1e-10
# Votes of the people in one group, at most, and those from which on people are dealt into several groups.
VOTES, FEW = 10_000_000, 100_000


def returned(smoothing: float, mean: float | None):
    """The function that gives each item the sum of its voters' smoothed means, among the people of one group.

    The means are those of the items' ``step``, or of the votes' distance from ``mean`` if that is given.
    """

    def back(votes: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        ids = items["item"].to_numpy()
        at = np.searchsorted(ids, votes["item"].to_numpy())
        who = np.unique(votes["person"].to_numpy(), return_inverse=True)[1]
        value = items["step"].to_numpy()[at] if mean is None else votes["vote"].to_numpy() - mean
        leaning = np.bincount(who, weights=value) / (np.bincount(who) + smoothing)
        return pa.table({"item": ids, "back": np.bincount(at, weights=leaning[who], minlength=len(ids))})

    return back


def merits(votes: DataFrame, smoothing: float) -> DataFrame:
    """Every item's merit, free of its voters' leanings.

    ``votes`` has one row per ``person`` and ``item`` with a ``vote``. Each vote is
    taken as the mean of all, the person's leaning and the item's merit; the
    leanings and merits are those with the smallest sum of squared errors plus
    ``smoothing`` times their own squares. Returns ``item``, ``votes``,
    ``mean_vote`` and ``score``, the mean plus the merit.

    Solved by conjugate gradients over the items, in few rounds even where items
    have so many votes that plain averaging in turns would hardly move. People
    are dealt into groups, whose votes are kept where they are: a round sends
    one number per item to each group that voted on it, and one back.
    """
    votes = materialize(votes.select("person", "item", "vote"))
    total = votes.agg(F.count(F.lit(1)).alias("n"), F.avg("vote").alias("mean")).first()
    mean = total["mean"] or 0.0
    # More groups share the work, but each needs the numbers of its items.
    groups = max(1, math.ceil(total["n"] / VOTES), math.ceil(math.sqrt(total["n"] / FEW)))
    tasks = max(groups, int(votes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    held = votes.withColumn("group", F.pmod(F.xxhash64("person"), F.lit(groups)).cast("int")) \
        .repartition(tasks, "group").sortWithinPartitions("group").persist()

    def from_people(items: DataFrame, mean: float | None = None) -> DataFrame:
        sent = items.select(F.explode("groups").alias("group"), "item", "step")
        return held.groupBy("group").cogroup(sent.groupBy("group")).applyInArrow(
            returned(smoothing, mean), "item long, back double").groupBy("item").agg(F.sum("back").alias("back"))

    weight = F.col("votes") + smoothing
    items = materialize(held.groupBy("item").agg(
        F.count(F.lit(1)).alias("votes"), F.avg("vote").alias("mean_vote"), F.sum(F.col("vote") - mean).alias("total"),
        F.collect_set("group").alias("groups"), F.lit(0.0).alias("step")))
    state = materialize(items.join(from_people(items, mean), "item").select(
        "item", "votes", "groups", F.lit(0.0).alias("merit"), (F.col("total") - F.col("back")).alias("rest")))
    size = lambda rows: rows.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0] or 0.0
    error = size(state)
    enough = error * TOLERANCE ** 2
    state = state.withColumn("step", F.col("rest") / weight)
    while error > enough:
        state = materialize(state.join(from_people(state), "item").withColumn("change", weight * F.col("step") - F.col("back")).drop("back"))
        length = error / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.withColumn("merit", F.col("merit") + length * F.col("step")) \
            .withColumn("rest", F.col("rest") - length * F.col("change")).drop("change")
        before, error = error, size(state)
        state = state.withColumn("step", F.col("rest") / weight + error / before * F.col("step"))
    held.unpersist()
    return items.select("item", "votes", "mean_vote").join(state.select("item", (F.col("merit") + mean).alias("score")), "item")
