"""Mix document sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its share of the wanted amount of text
over the text it has. Every document draws its number of copies from a Poisson
distribution with that mean: a hash of the seed and its id gives a uniform
number, and the distribution function turns it into a count; a high mean is
reached by several such draws. The copies are then shuffled globally by another
hash. The draw needs no state, so a lost task repeats it exactly, and a source's
amount of text meets its target in expectation with a relative error that
shrinks as the source grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import ensure_checkpoint_dir

BROADCAST_SOURCES = 10_000
# Higher rates are drawn as a sum of draws at rates up to this one, which has the same distribution.
HIGHEST_RATE = 200


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def _poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where the rest is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate / k)
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """(source, rate): the mean number of copies of a document of each source.

    ``weights`` has the columns ``source`` and ``weight``; a source it lacks gets none.
    Without it, a source weighs the square root of its text, which lifts small ones.
    The mix as a whole holds ``epochs`` times the text of ``docs``.
    """
    chars = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum(chars).alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.sqrt("chars"))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select(
            "source", "chars", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight")
        )
    ensure_checkpoint_dir(docs.sparkSession)
    weighed = weighed.checkpoint(eager=True)
    total = weighed.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    scale = epochs * total["chars"] / total["weight"]
    return weighed.select("source", (F.col("weight") * F.lit(float(scale)) / F.col("chars")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 0, copy: str | None = None
) -> DataFrame:
    """Documents repeated to the target weights, in random order.

    Keeps the columns of ``docs``; ``copy`` names one more that numbers a document's
    copies from 1. Documents with a null source form a source of their own, rows that
    repeat an id get the same number of copies, and an empty table gives an empty one.
    """
    draws = F.greatest(F.ceil(F.col("rate") / HIGHEST_RATE), F.lit(1))
    rates = repetition_rates(docs, weights, epochs).select(
        F.col("source").alias("rate_source"), draws.alias("draws"), _poisson_steps(F.col("rate") / draws).alias("steps")
    )
    # Sources are usually few; with very many, the documents are joined by shuffling instead.
    few = len(rates.select("rate_source").take(BROADCAST_SOURCES + 1)) <= BROADCAST_SOURCES
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    joined = packed.join(
        F.broadcast(rates) if few else rates, F.col("doc.source").eqNullSafe(F.col("rate_source"))
    )

    def add_draw(total: Column, draw: Column) -> Column:
        u = _uniform(F.lit(seed), F.lit("copies"), F.col("doc.doc_id"), draw)
        return total + F.size(F.filter("steps", lambda below: below <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws").cast("int")), F.lit(0), add_draw)
    repeated = (
        joined.select("doc", copies.alias("copies"))
        .where(F.col("copies") > 0)
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("nth"))
        .withColumn("place", F.xxhash64(F.lit(seed), F.lit("order"), F.col("doc.doc_id"), F.col("nth")))
    )
    shuffled = repeated.repartition("place").sortWithinPartitions("place")
    columns = [F.col("doc").getField(c).alias(c) for c in docs.columns]
    return shuffled.select(*columns, *([F.col("nth").alias(copy)] if copy else []))
