"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Everything here is built from DataFrame functions, so the work stays inside Spark's own code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.common import WORD, same, stored, whole_text

#: Ranks are cut into this many classes to find where a source's sample ends.
RANK_CLASSES = 1024


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """``sources`` (source, source_size) with the ``target`` of each: all words shared out by weight.

    The weights are dealt to the sources in the order of their names (by code point, a missing
    name last), over and over. No target is above ``max_repeats`` times its source; what such
    sources leave goes to the others by weight. The uncapped sources then all get the same number
    of words for each unit of weight, and that level follows from running sums over the sources in
    the order in which they reach their cap.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("cap", max_repeats * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    fits = ranked.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
    shared = F.min_by("level", F.when(F.col("fits"), F.col("cap") / F.col("weight"))).over(everything)
    return fits.withColumn("shared", shared).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, source, text): how often the mix takes it.

    A source that must supply ``r`` times its words gives ``floor(r)`` copies of every document;
    the rest is a sample. Documents are ranked by random odds divided by inclusion odds, the
    smallest first, and taken until the source's words are as near its target as whole documents
    allow. The inclusion odds grow with a document's length: long documents are settled first, and
    the sample ends among short ones, close to its target. ``copies`` never exceeds ``max_repeats``; ``taken`` is
    copies times words.

    The sum over a source runs over ``RANK_CLASSES`` classes of ranks first and then over the
    documents of the one class in which the sample ends, so no task sees a whole source. The random
    numbers come from ``doc_id`` and ``seed``: a rerun takes the same documents. Missing texts
    have no words, and a missing source is a source of its own. Repeated rows count and are drawn
    one by one; those with equal id, source and size share their draw, and all go the same way.
    An empty table gives an empty result. Other columns are ignored.
    """
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0 ** 53
    sized = stored(docs.select("doc_id", "source", size.alias("size"))
                   .withColumn("odds", draw / (1 - draw) / F.greatest(F.col("size"), F.lit(1))), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("whole", F.floor(ratio + 1e-12).cast("long"))
            .withColumn("part", F.greatest(F.lit(0.0), ratio - F.col("whole")))
            .withColumn("wanted", F.col("part") * F.col("source_size")))
    plan = stored(plan, "mix-plan")

    # The inclusion odds of a source are one factor for all its documents: they don't change the
    # order inside it, and the running sum finds where its sample ends.
    ranked = sized.withColumn("class", F.floor(F.col("odds") / (F.col("odds") + 0.002) * RANK_CLASSES).cast("int"))
    classes = ranked.groupBy("source", "class").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    joined = classes.join(plan, same(classes, plan, ["source"])).select(
        classes["source"], "class", "before", "wanted",
        (F.col("before") + F.col("words") <= F.col("wanted")).alias("inside"), (F.col("before") < F.col("wanted")).alias("begun"))
    ends = joined.where(F.col("begun") & ~F.col("inside")).select("source", F.col("class").alias("last"), "before", "wanted")

    plan = plan.join(ends.select(F.col("source").alias("s"), "last", "before"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    rows = ranked.join(plan, same(ranked, plan, ["source"])).select(
        ranked["source"], "doc_id", "size", "odds", "class", "source_size", "target", "whole", "wanted", "last", "before")
    at_end = F.coalesce(F.col("class") == F.col("last"), F.lit(False)) & (F.col("size") > 0)
    inside = (F.col("wanted") > 0) & (F.col("last").isNull() | (F.col("class") < F.col("last")))
    by_rank = Window.partitionBy("source").orderBy("odds", "doc_id", "size")
    last = rows.where(at_end).withColumn("sum", F.col("before") + F.sum("size").over(by_rank))
    # The document that crosses the target is taken if that brings the sum nearer to it.
    last = last.withColumn("extra", (F.col("sum") - F.col("size") / 2.0 <= F.col("wanted")).cast("long"))
    rest = rows.where(~at_end).withColumn("extra", inside.cast("long"))
    names = ["doc_id", "source", "size", "source_size", "target", "whole", "extra"]
    return last.select(names).unionByName(rest.select(names)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"),
        ((F.col("whole") + F.col("extra")) * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as ``mix_sources`` says, or not at all."""
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    keys = [F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size")]
    copies = mix_sources(docs, **options).groupBy(*keys).agg(F.max("copies").cast("int").alias("__copies")).where("__copies > 0")
    met = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source")) & (size == F.col("__size"))
    return docs.join(copies, met).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)
