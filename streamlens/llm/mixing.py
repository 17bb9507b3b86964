"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree, for instance domain, language, source.  A token budget
goes down the tree: each node shares its part among its children by weight.  A
child that cannot use its share, for its documents are too few even when they
are repeated, takes what it can, and its siblings share the rest by weight;
only what a whole family cannot use goes to the families beside it.

Each leaf then takes its documents in a seeded random order, epoch after epoch,
until its budget is spent: whole epochs first, then a prefix of the next.

Everything is joins, groupings and windows.  The running token count inside a
leaf is taken in two steps, over slices of the random order and then within the
one slice where the budget ends, so a leaf with a third of all documents is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import materialize

#: Slices of a leaf's random order.
SLICES = 4096


def estimated_tokens(text: str = "text") -> Column:
    """Tokens that a text has by rule of thumb, one for every four bytes; a null text has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _weight(level: Column, weights: Mapping[str, float]) -> Column:
    """Weight by the value at one level; values without an entry weigh 1."""
    out = F.lit(1.0)
    for value, weight in weights.items():
        out = F.when(level.eqNullSafe(F.lit(value)), F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]],
                 budget: int, max_epochs: int) -> DataFrame:
    """Tokens that each leaf may spend, from rows ``(*levels, tokens)``: adds the column ``budget``,
    which is null in branches of weight 0.

    At each level, the children with the least room for their weight fill up
    first.  With ``room`` and ``weight`` summed over those that are full, the
    others get ``(parent's part - room) * own weight / remaining weight``.
    """
    room = leaves.withColumn("__part", F.lit(float(budget))).withColumn("__room", F.col("tokens") * float(max_epochs))
    for depth, level in enumerate(levels):
        parents, nodes = list(levels[:depth]), list(levels[:depth + 1])
        children = room.groupBy(*nodes).agg(F.sum("__room").alias("__child_room"), F.first("__part").alias("__part"))
        children = children.withColumn("__weight", _weight(F.col(level), weights[depth])).withColumn(
            "__ratio", F.when(F.col("__weight") > 0, F.col("__child_room") / F.col("__weight")))
        family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        fullest = family.orderBy(F.asc_nulls_last("__ratio"), level)
        before = fullest.rowsBetween(Window.unboundedPreceding, -1)
        rest = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        # What one unit of weight gets if all children before this one are full.
        unit = (F.col("__part") - F.coalesce(F.sum("__child_room").over(before), F.lit(0.0))) / F.sum("__weight").over(rest)
        children = children.withColumn("__unit", F.when(F.col("__weight") > 0, unit))
        # The first child that does not fill up sets the unit for all after it.
        children = children.withColumn("__open", F.when(F.col("__unit") <= F.col("__ratio"), F.col("__unit")))
        level_unit = F.first("__open", ignorenulls=True).over(
            fullest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        share = F.least("__child_room", F.coalesce(level_unit, F.col("__ratio")) * F.col("__weight"))
        children = children.withColumn("__part", F.when((F.col("__weight") > 0) & F.col("__part").isNotNull(), share))
        keyed = children.select(*[F.col(n).alias(f"__{i}") for i, n in enumerate(nodes)], "__part")
        same = [F.col(n).eqNullSafe(F.col(f"__{i}")) for i, n in enumerate(nodes)]
        room = room.drop("__part").join(keyed, same).drop(*[f"__{i}" for i in range(len(nodes))])
    return room.withColumn("budget", F.floor(F.col("__part") + 1e-6)).drop("__part", "__room")


def mix(docs: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], tokens: str,
        key: str = "doc_id", budget: int | None = None, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """The documents that fill ``budget`` tokens, with the column ``epoch`` (from 0) added.

    ``levels`` are the columns from the root of the tree to its leaves, and
    ``weights`` has a mapping from value to weight for each; values without an
    entry weigh 1, a weight of 0 leaves a branch out.  Null is a value like any
    other.  ``tokens`` is the column with a document's length, where null
    counts as 0.  The default budget is as many tokens as there are.  A
    document comes once for each epoch that takes it, at most ``max_epochs``
    times; the last one of a leaf is taken only if it fits whole.  Documents
    without tokens come with the prefix that they fall in.  Rows that repeat
    ``key`` are documents of their own.
    """
    length = F.coalesce(F.col(tokens), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), F.col(key))
    docs = docs.withColumns({"__tokens": length, "__order": order})
    docs = docs.withColumn("__slice", F.pmod(F.shiftrightunsigned("__order", 20), F.lit(SLICES)).cast("int"))
    slices = materialize(docs.groupBy(*levels, "__slice").agg(F.sum("__tokens").alias("__in_slice")), "mix-slices")
    leaves = slices.groupBy(*levels).agg(F.sum("__in_slice").alias("tokens"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, levels, weights, budget, max_epochs)
    plan = plan.where("budget IS NOT NULL")
    whole = F.when(F.col("tokens") > 0, F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(max_epochs))).otherwise(0)
    plan = plan.withColumn("__whole", whole.cast("int")).withColumn(
        "__left", F.when(F.col("__whole") < max_epochs, F.col("budget") - F.col("__whole") * F.col("tokens")).otherwise(-1))
    renamed = [F.col(n).alias(f"__{i}") for i, n in enumerate(levels)]
    same = [F.col(n).eqNullSafe(F.col(f"__{i}")) for i, n in enumerate(levels)]
    extra = [f"__{i}" for i in range(len(levels))]
    # Tokens before each slice tell the slices that fit whole from the one where the budget ends.
    ahead = Window.partitionBy(*levels).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__ahead", F.coalesce(F.sum("__in_slice").over(ahead), F.lit(0)))
    slices = slices.join(plan.select(*renamed, "__whole", "__left"), same).drop(*extra)
    slices = slices.select(*renamed, F.col("__slice").alias("__s"), "__whole", F.col("__left") - F.col("__ahead") >= F.col("__in_slice"),
                           F.col("__left") - F.col("__ahead")).toDF(*extra, "__s", "__whole", "__fits", "__left")
    placed = docs.join(slices, [*same, F.col("__slice") == F.col("__s")]).drop(*extra, "__s")
    ends = ~F.col("__fits") & (F.col("__left") > 0)
    within = Window.partitionBy(*levels, "__slice").orderBy("__order", key)
    cut = placed.where(ends).withColumn("__fits", F.sum("__tokens").over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) <= F.col("__left"))
    chosen = placed.where(~ends).unionByName(cut)
    epochs = F.col("__whole") + F.col("__fits").cast("int")
    return chosen.where(epochs > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1))).drop(
        "__tokens", "__order", "__slice", "__whole", "__fits", "__left")
