"""Mixing sources to target weights by entropy balancing.

Each source must supply a target number of words.  Among all document rates that meet the
targets and stay below a largest number of repeats, entropy balancing takes those closest
to one copy each.  They have the form ``min(max_repeats, exp(tilt * size))`` with one
tilt per source, the solution of a convex dual that safeguarded Newton steps find.  The
rates are then rounded into whole copies whose words add up to the targets.

Rates depend on source and size alone, so the steps run over counts per (source, size).
Everything is DataFrame operations; the only windows over all sources see one row each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark.llm.text import WORD, unused
from medallion_spark.session import checkpoint_root

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
#: Largest relative distance between the words that the rates give and the target.
TOLERANCE = 1e-7
#: Parts into which documents of one source and size are dealt to be numbered.
_SALTS = 64
_STEPS_PER_PASS = 6


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size): all words shared by weight, no
    source above ``max_repeats`` times its size, the excess shared among the others.

    Weights go to the sources in code point order, null last, and repeat.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sources.withColumns({
        "_weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int")),
        "_most": F.col("source_size") * float(max_repeats)})
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # The level is what a unit of weight gets once all sources before this one are full.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", left / weight_left)
    open_level = F.max(F.when(F.col("_most") / F.col("_weight") > F.col("_level"), F.col("_level"))).over(everything)
    target = F.least("_most", F.col("_weight") * open_level)
    return rows.withColumn("target", target).drop("_weight", "_most", "_level")


def _rate(tilt: Column, size: Column, scale: Column, max_repeats: int) -> Column:
    return F.least(F.lit(float(max_repeats)), F.exp(F.least(tilt * size / scale, F.lit(50.0))))


def _tilts(strata: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """One row per source: ``key``, ``target``, ``scale`` and the ``tilt`` that meets the target."""
    scale = F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))
    whole = F.col("target") / F.col("source_size")
    state = (strata.groupBy("key").agg(scale.alias("scale")).join(targets, "key")
             .select("key", "target", "scale",
                     F.when(whole < 1, F.col("scale") * F.ln(whole)).otherwise(0.0).alias("low"),
                     F.when(whole > 1, F.col("scale") * math.log(max_repeats)).otherwise(0.0).alias("high"),
                     F.when(whole > max_repeats * (1 - 1e-12), F.col("scale") * math.log(max_repeats))
                     .otherwise(0.0).alias("tilt"), F.lit(math.inf).alias("error"))).checkpoint()
    columns = ["key", "target", "scale", "low", "high", "tilt"]
    while (state.agg(F.max("error")).first()[0] or 0.0) > TOLERANCE:
        for _ in range(_STEPS_PER_PASS):
            rate = _rate(F.col("tilt"), F.col("size"), F.col("scale"), max_repeats)
            words = F.col("n") * F.col("size") * rate
            slope = F.when(rate < max_repeats, words * F.col("size") / F.col("scale")).otherwise(0.0)
            sums = (strata.join(state.select(*columns), "key").groupBy(*columns)
                    .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
            error = F.abs(F.col("words") / F.col("target") - 1)
            sums = sums.withColumns({
                "error": error,
                "low": F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(F.col("words") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))})
            newton = F.col("tilt") - F.ln(F.col("words") / F.col("target")) * F.try_divide("words", "slope")
            inside = (newton > F.col("low")) & (newton < F.col("high"))
            step = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
            state = sums.select("key", "target", "scale", "low", "high",
                                F.when(error <= TOLERANCE, F.col("tilt")).otherwise(step).alias("tilt"), "error")
        state = state.checkpoint()
    return state.select("key", "target", "scale", "tilt")


def _whole_copies(strata: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``copies``, a whole number for each (source, size), near ``n * rate``.

    Running totals are rounded from the longest documents to the shortest; what then
    misses the target is made up by single copies of ever shorter documents.
    """
    source = Window.partitionBy("key")
    down = source.orderBy(F.desc("size"))
    before = down.rowsBetween(Window.unboundedPreceding, -1)
    upto = F.floor(F.sum(F.col("n") * F.col("rate")).over(down) + 0.5)
    rows = strata.withColumn("_upto", upto)
    copies = F.col("_upto") - F.coalesce(F.lag("_upto").over(down), F.lit(0))
    rows = rows.withColumn("copies", F.greatest(F.lit(0), F.least(copies, F.col("n") * max_repeats)))
    for _ in range(4):
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        rows = rows.withColumn("_gap", gap)
        room = F.when(F.col("_gap") > 0, F.col("n") * max_repeats - F.col("copies")).otherwise(F.col("copies"))
        rows = rows.withColumn("_room", F.when(F.col("size") <= F.abs("_gap"), room).otherwise(0))
        used = F.coalesce(F.sum(F.col("_room") * F.col("size")).over(before), F.lit(0))
        fits = F.floor((F.abs("_gap") - used) / F.col("size"))
        change = F.greatest(F.lit(0), F.least("_room", fits)) * F.signum("_gap").cast("int")
        rows = rows.withColumn("copies", F.col("copies") + change)
    return rows.select("key", "size", "n", "copies")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target`` (its
    source's) and ``copies``, how often the mix takes it.

    A null source is a source of its own.  Null texts and texts without words have size 0
    and are not taken.  Which documents of one source and size get a copy more than others
    follows from their ids, so reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("bigint").alias("size")).checkpoint()
    # A key that is never null, so that joins match the null source too.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    counts = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")),
                             weights, max_repeats).withColumn("key", key).drop("source").checkpoint()
    strata = counts.where("size > 0").select(key.alias("key"), "size", "n").checkpoint()
    rate = _rate(F.col("tilt"), F.col("size"), F.col("scale"), max_repeats)
    tilts = _tilts(strata, targets.where("source_size > 0"), max_repeats)
    planned = _whole_copies(strata.join(tilts, "key").withColumn("rate", rate), max_repeats)

    # Number the documents of a source and size: within parts first, then parts one after another.
    part = Window.partitionBy("key", "size", "_part")
    dealt = rows.select("doc_id", key.alias("key"), "size",
                        F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).alias("_part"))
    parts = dealt.groupBy("key", "size", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    offset = F.coalesce(F.sum("_rows").over(Window.partitionBy("key", "size").orderBy("_part")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (parts.withColumn("_offset", offset).join(planned, ["key", "size"], "left")
             .join(targets, "key").drop("_rows"))
    place = F.col("_offset") + F.row_number().over(part.orderBy("doc_id"))
    share = lambda place: F.floor(place * F.col("copies") / F.col("n"))
    return (dealt.join(parts, ["key", "size", "_part"]).withColumn("_place", place)
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(share(F.col("_place")) - share(F.col("_place") - 1), F.lit(0)).alias("copies")))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents as often as the mix takes them, all columns unchanged.  Rows that
    repeat an id are each taken as often as the one taken most."""
    own, times, copy = unused(docs, "_id", "_copies", "_copy")
    copies = mix(docs, weights, max_repeats).where("copies > 0").groupBy(F.col("doc_id").alias(own)).agg(
        F.max("copies").alias(times))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(own)))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
