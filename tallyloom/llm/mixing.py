"""Mix sources of a corpus to target weights by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.llm.text import WORD, settle, with_rank

NEWTON_STEPS = 16
REPAIR_PASSES = 6


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words each source should give: shares of the total by weight, capped.

    ``sources`` has ``source_key, source, source_size``.  Sources take the
    weights in turn, ordered by name, null last.  No target exceeds
    ``max_repeats`` times its source; what that leaves over goes to the others
    by weight.  With sources ordered by cap per weight, the common level of the
    uncapped ones is the highest of the levels found source by source.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("level", (F.sum("source_size").over(everything) - before) / after)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "cap", "level")
    )


def document_copies(lengths: DataFrame, max_repeats: int) -> DataFrame:
    """Copies to take of the documents of each length, so that sources meet their targets.

    ``lengths`` has one row per source and document length: ``source_key, size,
    n`` (documents), ``docs, source_size, target`` (its source's).

    Entropy balancing: among all document rates between 0 and ``max_repeats``
    that give a source its target number of words, take those closest to 1 in
    relative entropy.  A document's divergence is weighted by its length plus
    the source's mean, so the solution is ``exp(lambda * size / (size + mean))``
    with one multiplier per source: the root of the convex dual's gradient,
    found for all sources at once by Newton steps kept inside a bracket.

    Rates become whole copies by rounding their running sum from the longest
    documents to the shortest.  What then is missing or too much is made up by
    further copies (or fewer) of documents no longer than the difference, which
    at least halves it with every pass.
    """
    longest_first = Window.partitionBy("source_key").orderBy(F.desc("size"))
    source = longest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = longest_first.rowsBetween(Window.unboundedPreceding, 0)
    earlier = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("n") * F.col("size")

    def rate(multiplier: str):
        return F.least(F.exp(F.col(multiplier) * F.col("tilt")), F.lit(float(max_repeats)))

    mean = F.col("source_size") / F.col("docs")
    cells = (
        lengths.withColumn("tilt", F.coalesce(F.col("size") / (F.col("size") + mean), F.lit(0.0)))
        .withColumn("multiplier", F.lit(0.0))
        .withColumn("low", F.lit(-100.0))
        .withColumn("high", F.lit(100.0))
    )
    for _ in range(NEWTON_STEPS):
        free = F.when(rate("multiplier") < max_repeats, rate("multiplier")).otherwise(0.0)
        newton = F.col("multiplier") - F.try_divide(F.col("gap"), F.col("slope"))
        cells = (
            cells.withColumn("gap", F.sum(words * rate("multiplier")).over(source) - F.col("target"))
            .withColumn("slope", F.sum(words * F.col("tilt") * free).over(source))
            .withColumn("low", F.when(F.col("gap") < 0, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") > 0, F.col("multiplier")).otherwise(F.col("high")))
            .withColumn(
                "multiplier",
                F.when(F.col("gap") == 0, F.col("multiplier"))
                .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
        )
    cells = (
        cells.withColumn("rounded", F.floor(F.sum(F.col("n") * rate("multiplier")).over(so_far) + 0.5))
        .withColumn("copies", F.col("rounded") - F.coalesce(F.lag("rounded").over(longest_first), F.lit(0)))
        .withColumn("copies", F.greatest(F.lit(0), F.least("copies", F.col("n") * max_repeats)))
    )
    for _ in range(REPAIR_PASSES):
        missing = F.abs("missing")
        room = F.when(F.col("missing") > 0, F.col("n") * max_repeats - F.col("copies")).otherwise(F.col("copies"))
        used = F.coalesce(F.sum(F.col("room") * F.col("size")).over(earlier), F.lit(0))
        step = F.floor((missing - F.col("used")) / F.greatest(F.col("size"), F.lit(1)))
        cells = (
            cells.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
            .withColumn("room", F.when((F.col("size") > 0) & (F.col("size") <= missing), room).otherwise(0))
            .withColumn("used", used)
            .withColumn("step", F.greatest(F.lit(0), F.least(step, "room")))
            .withColumn("copies", F.col("copies") + F.signum("missing").cast("long") * F.col("step"))
        )
    return cells.select("source_key", "size", "n", "copies")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many times a training mix takes each document.

    The mix is as large as the corpus, counted in words (null text: none).
    Sources share it by weight, within ``max_repeats`` times their own words; a
    null source is a source of its own.  See ``source_targets`` and
    ``document_copies`` for targets and copies.  Documents of one source and
    length are alike; which of them get the odd extra copy follows a hash of
    their id, so reruns agree.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, one row per
    input row; an empty table gives none.
    """
    sized = settle(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    lengths = settle(sized.groupBy("source_key", "source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = lengths.groupBy("source_key", "source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs")
    )
    targets = source_targets(sources, weights, max_repeats)
    goals = targets.select("source_key", "source_size", "docs", "target")
    copies = document_copies(lengths.drop("source").join(goals, "source_key"), max_repeats)
    plan = copies.join(goals, "source_key")
    per_doc = F.floor(F.col("copies") / F.col("n"))
    extra = (F.col("turn") < F.col("copies") - per_doc * F.col("n")).cast("long")
    return (
        with_rank(sized, ["source_key", "size"], "doc_id", "turn")
        .join(plan, ["source_key", "size"])
        .withColumn("copies", per_doc + extra)
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
