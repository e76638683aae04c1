"""Mixing sources to target weights by Pareto order sampling.

A source's target, divided by its size, says how often its documents are
wanted.  The whole part of that number gives every document certain copies.
The rest is drawn with unequal probabilities, higher for longer documents and
those preferred, which are scaled so that the expected words are those still
missing.  Documents are ranked by their random odds divided by their inclusion
odds, and the first ones are taken until the missing words are reached.  The
sample size is fixed in words, so a source misses its target by half a document
at most.

No source is ever sorted in one task.  Ranks are binned, the bins of a source
are summed, and only the documents of the one bin in which its cut falls are
put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.llm.common import WORD, stored, unused, whole

BINS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most_copies: int) -> DataFrame:
    """Words wanted from each source, for a frame of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``most_copies`` times the
    source, and what is left goes to the other sources by weight.  The windows
    hold one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    most = F.col("source_size") * most_copies
    # Sources reach their limit in the order of limit per weight.  With all
    # earlier ones at their limit, the rest would get this much per weight;
    # the largest such value is the one at which nobody is above the limit.
    order = Window.orderBy(most / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = weighed.withColumn("level", (budget - before) / rest)
    return level.select("source", "source_size", F.least(
        most.cast("double"), F.col("weight") * F.max("level").over(Window.partitionBy())
    ).alias("target"))


def _odds(id_col: str, text_col: str, seed: int) -> Column:
    """Random odds from the id and the text, so that reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), whole(text_col)), 12)
    u = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
    return u / (1 - u)


def _words(text_col: str) -> Column:
    return F.regexp_count(whole(text_col), F.lit(WORD)).cast("long")


def _liking(size: Column, preference: Column | None) -> Column:
    """What inclusion probabilities are proportional to."""
    liked = F.sqrt(F.greatest(F.lit(1), size))
    return liked if preference is None else liked * F.coalesce(preference, F.lit(1.0))


def inclusion(liking: Column, scale: Column) -> Column:
    """The probability that a document is in the sample."""
    return F.least(F.lit(1.0), liking * scale)


def _rank(odds: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, brought from 0..infinity to 0..1."""
    return odds * (1 - chance) / (odds * (1 - chance) + chance)


def _scales(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the factor that makes expected words equal the missing ones.

    Documents that would get more than certainty are certain, and the others
    share the rest.  The likings of a source are summed in bins, so few rows are
    put in order.
    """
    bins = (sized.groupBy("source", F.floor(F.log2("liking") * 16).alias("bin"))
            .agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("liking")).alias("mass"),
                 F.max("liking").alias("most")).withColumnRenamed("source", "bin_source"))
    order = Window.partitionBy("bin_source").orderBy(F.desc("bin"))
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    scale = F.try_divide(F.col("missing") - F.coalesce(F.sum("words").over(above), F.lit(0)),
                         F.sum("mass").over(rest))
    # The first bin from which on nobody gets more than certainty decides.
    tried = targets.join(bins, F.col("source").eqNullSafe(F.col("bin_source"))).select(
        "bin_source", "bin", "most", scale.alias("scale"))
    return tried.where(F.col("scale") * F.col("most") <= 1).groupBy("bin_source").agg(
        F.max_by("scale", "bin").alias("scale"))


def plan_mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", weights: Sequence[float] = (3, 1, 2),
                 share: float = 1.5, most_copies: int = 2, seed: int = 0,
                 preference: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and for each source the target and the cut.

    A document's inclusion probability is proportional to the square root of its
    length and to ``preference``, a positive number (null counts as 1).  The
    documents' frame holds ``id``, ``source``, ``size``, ``chance`` and ``rank``.
    """
    liked = F.lit(1.0) if preference is None else preference
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        _words(text_col).alias("size"), liked.alias("preference"),
        _odds(id_col, text_col, seed).alias("odds"))).select(
        "id", "source", "size", "odds",
        _liking(F.col("size"), F.col("preference")).alias("liking"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(
        source_targets(sizes, weights, share, most_copies)
        .withColumn("certain", F.floor(times).cast("int"))
        .withColumn("missing", F.greatest(
            F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size"))))
    targets = stored(targets.join(
        _scales(sized, targets), F.col("source").eqNullSafe(F.col("bin_source")), "left").select(
        *targets.columns, F.coalesce("scale", F.lit(1.0)).alias("scale")))
    scales = targets.select(F.col("source").alias("scaled"), "scale")
    chance = inclusion(F.col("liking"), F.col("scale"))
    sized = sized.join(scales, F.col("source").eqNullSafe(F.col("scaled"))).select(
        "id", "source", "size", chance.alias("chance"), _rank(F.col("odds"), chance).alias("rank"))
    number = F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)).cast("int")
    binned = sized.withColumn("bin", number)
    running = Window.partitionBy("source").orderBy("bin")
    bins = (binned.groupBy("source", "bin").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(running) - F.col("words"))
            .withColumnRenamed("source", "bin_source"))
    cut_bins = stored(
        bins.join(targets, F.col("bin_source").eqNullSafe(F.col("source")))
        .where("before <= missing and missing < before + words")
        .select("bin_source", F.col("bin").alias("cut_bin"), "before", "missing"))
    inside = binned.join(cut_bins, F.col("source").eqNullSafe(F.col("bin_source"))
                         & (F.col("bin") == F.col("cut_bin")))
    reached = F.col("before") + F.sum("size").over(
        Window.partitionBy("bin_source").orderBy("rank")) - F.col("size") / 2
    last = (inside.withColumn("taken", reached <= F.col("missing"))
            .groupBy("bin_source", "cut_bin")
            .agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("last"))
            .select(F.col("bin_source").alias("cut_source"), F.coalesce(
                "last", F.col("cut_bin") / BINS - F.lit(0.5 / BINS)).alias("cut")))
    cuts = targets.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("cut_source"), "source_size", "target", "certain", "scale",
        # Without a cut inside the source, nothing or everything is missing.
        F.coalesce("cut", F.when(F.col("missing") > 0, 2.0).otherwise(-1.0)).alias("cut"))
    return sized, stored(cuts)


def _copies(rank: Column) -> Column:
    return F.col("certain") + (rank <= F.col("cut")).cast("int")


def mixture_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: size, its source's size and target, and words taken.

    A null text has no words.  Null sources form a source of their own.
    Repeated rows of one id and text share a rank and are taken or left
    together.  An empty table gives an empty result; other columns are ignored.
    """
    sized, cuts = plan_mixture(docs, **options)
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
            .select(F.col("id").alias(options.get("id_col", "doc_id")), "size", "source_size",
                    "target", (F.col("size") * _copies(F.col("rank"))).alias("taken")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = 0, **options) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken."""
    _, cuts = plan_mixture(docs, id_col, text_col, source_col, seed=seed, **options)
    copy, cut, certain, source, scale = (
        unused(docs, c) for c in ("copy", "cut", "certain", "mixed", "scale"))
    cuts = cuts.select(F.col("cut_source").alias(source), F.col("cut").alias(cut),
                       F.col("certain").alias(certain), F.col("scale").alias(scale))
    rank = _rank(_odds(id_col, text_col, seed), inclusion(
        _liking(_words(text_col), options.get("preference")), F.col(scale)))
    times = F.col(certain) + (rank <= F.col(cut)).cast("int")
    return (docs.join(cuts, F.col(source_col).eqNullSafe(F.col(source)))
            .select(*docs.columns, F.explode(F.array_repeat(F.lit(1), times)).alias(copy))
            .drop(copy))
