"""Mix sources to target weights by capped water-filling.

Each source gets a share of the budget by its weight, but never more than
``max_epochs`` times its own size; what the clamped sources cannot take is dealt
to the others by weight until nobody is above the cap.  A source's target is then
met by whole repetitions of all its documents and one more of a seeded sample.

Sizes are words.  A null text has size 0; a null source is a source of its own.
Identical rows share one place in the seeded order and are taken together.  An
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import store

#: Bits of a place inside one of the 4,096 steps in which the seeded order is first summed.
STEP_BITS = 28


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def seeded_place(seed: int) -> Column:
    """A document's place, from 0 up to 2 ** 40, in the seeded order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)), F.xxhash64("text")), 24)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``size`` and ``weight``, clamped at ``max_epochs * size``.

    The level is what one unit of weight receives.  It only rises as sources are
    clamped, so it settles after at most one round per source; each round is one sum.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = cap <= F.col("weight") * F.lit(level)
        used, weight = sources.agg(F.sum(F.when(clamped, cap)), F.sum(F.when(~clamped, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", cap)
        new = (budget - (used or 0.0)) / weight
        if new <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = new


def mixing_plan(sized: DataFrame, weights: DataFrame, budget_share: float = 1.5,
                max_epochs: float = 2.0) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``whole`` repetitions and the sample's last ``place``.

    ``sized`` has source, size and place per document; ``weights`` has source and weight.
    """
    sums = store(sized.groupBy("source", F.shiftright("place", STEP_BITS).alias("step")).agg(F.sum("size").alias("words")),
                 "mix-steps")
    totals = sums.groupBy("source").agg(F.sum("words").alias("size"))
    w = weights.select(F.col("source").alias("_source"), "weight")
    sources = store(totals.join(w, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-sources")
    budget = budget_share * (sources.agg(F.sum("size")).first()[0] or 0)
    plan = (water_fill(sources, budget, max_epochs)
            .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-9)).otherwise(0))
            .withColumn("part", F.greatest(F.col("target") - F.col("whole") * F.col("size"), F.lit(0.0)))
            .withColumnRenamed("size", "source_size"))

    # The step of the seeded order in which the sample reaches its size, then the document in that step.
    by_source = Window.partitionBy("source").orderBy("step")
    steps = sums.withColumn("before", F.sum("words").over(by_source) - F.col("words"))
    p = plan.select(F.col("source").alias("_source"), "part")
    crossing = store(
        steps.join(p, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("before") < F.col("part")) & (F.col("before") + F.col("words") >= F.col("part")))
        .select("_source", F.col("step").alias("_step"), "before", "part"), "mix-crossing")
    inside = sized.join(crossing, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.shiftright("place", STEP_BITS) == F.col("_step")))
    order = Window.partitionBy("source").orderBy("place")
    last = (inside.withColumn("middle", F.col("before") + F.sum("size").over(order) - F.col("size") / 2)
            .groupBy("_source", "_step")
            .agg(F.max(F.when(F.col("middle") <= F.col("part"), F.col("place"))).alias("place")))
    cut = last.select("_source", F.coalesce("place", F.shiftleft("_step", STEP_BITS) - 1).alias("place"))
    return store(plan.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .withColumn("place", F.coalesce("place", F.lit(-1)))
                 .select("source", "source_size", "target", "whole", F.col("place").alias("last_place")), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to rows with source and place the plan's columns and ``copies``, how often the mix takes them."""
    p = plan.withColumnRenamed("source", "_source")
    return (rows.join(p, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", (F.col("whole") + (F.col("place") <= F.col("last_place")).cast("int")).cast("int")))


def mix_documents(docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, max_epochs: float = 2.0,
                  seed: int = 1) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan takes it."""
    sized = store(docs.select("source", word_count().alias("size"), seeded_place(seed).alias("place")), "mix-sizes")
    plan = mixing_plan(sized, weights, budget_share, max_epochs)
    rows = docs.select(F.struct("*").alias("row"), "source", seeded_place(seed).alias("place"))
    copies = F.array_repeat(F.lit(0), F.col("copies"))
    return with_copies(rows, plan).select("row", F.explode(copies)).select("row.*")


def ranked_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for the sources of ``docs``: ``cycle`` repeated over their names by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select("source").distinct().select("source", F.get(values, rank % len(cycle)).alias("weight"))
