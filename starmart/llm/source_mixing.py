"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.operators.keys import with_row_key

# The size of the mix as a share of all sources, and how often it may take a document.
SHARE = 1.5
PASSES = 2
# Each source is queued in so many independent runs, whose offsets are summed.
RUNS = 1024

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, budget: float, passes: int) -> DataFrame:
    """``sources`` with ``target``: the words each has been served when all of them reach ``budget``.

    A source of weight w is served w words per unit of virtual time until its
    words have been served ``passes`` times. The others then share its excess,
    so the end of the mix moves on until no further source runs dry. Each step
    returns three sums to the driver, whatever the number of sources.
    """
    supply, weight = F.col("source_size") * passes, F.col("weight")
    end, dry = 0.0, None
    while True:
        done = supply <= weight * F.lit(end)
        sums = sources.agg(F.sum(F.when(done, supply)).alias("served"), F.sum(F.when(~done, weight)).alias("open"),
                           F.count(F.when(done, 1)).alias("dry")).first()
        if sums["dry"] == dry or not sums["open"]:
            return sources.withColumn("target", F.least(supply.cast("double"), weight * F.lit(end)))
        dry, end = sums["dry"], max(end, (budget - (sums["served"] or 0)) / sums["open"])


def mix_sources(docs: DataFrame, size: str, source: str, weights: DataFrame, share: float = SHARE,
                passes: int = PASSES) -> DataFrame:
    """Every document with what the mix takes of it, in the order in which the mix takes it.

    Returns the input row as ``row``, and size, source_size, target, taken, finish.
    Columns ``size`` and ``source`` of ``docs`` name a document's words and its
    source; ``weights`` has one row (source, weight) per source, weights above 0.

    Each source queues its documents in a shuffled order that a rerun repeats.
    A document's virtual finish time ``finish`` is the number of words of its
    source up to its end divided by the source's weight, so serving all queues
    by that time gives each source its share, and an exhausted queue leaves its
    share to the others. The mix ends when it holds ``share`` of all words. A
    source is queued up to ``passes`` times over, and the document that is being
    served at the end is cut there: ``taken`` counts its words in the mix over
    all passes, and the sources meet their targets to the word.

    Null sizes count as 0 and null sources are one source. Repeated rows are
    queued one by one. Sources missing in ``weights`` are an error.
    """
    def name_of(column: str) -> Column:  # never null, so that plain equality joins all sources
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")).alias("source")

    key = F.xxhash64(*docs.columns)
    rows = stored(docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        name_of(source), key.alias("place"), F.pmod(F.shiftright(key, 32), F.lit(RUNS)).alias("run")), "queued")
    runs = rows.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    sources = (runs.groupBy("source").agg(F.sum("run_size").alias("source_size"))
               .join(weights.select(name_of("source"), F.col("weight").cast("double").alias("known")), "source", "left"))
    no_weight = F.raise_error(F.lit("a source has no weight")).cast("double")
    sources = stored(sources.select("source", "source_size", F.coalesce("known", no_weight).alias("weight")), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = with_targets(sources, budget, passes)

    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)  # RUNS rows
    offsets = runs.withColumn("before", F.coalesce(F.sum("run_size").over(earlier), F.lit(0))).join(targets, "source")
    queue = Window.partitionBy("source", "run").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("upto", F.sum("size").over(queue)).join(offsets, ["source", "run"])
    end = F.col("before") + F.col("upto")
    left = F.round("target").cast("long") - end + F.col("size")  # of the target, when the document's turn comes

    def served(turn: int) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), left - F.lit(turn) * F.col("source_size")))

    return queued.select(
        "row", "size", "source_size", "target", sum(map(served, range(1, passes)), served(0)).cast("long").alias("taken"),
        (end / F.col("weight")).alias("finish")).orderBy("finish", F.xxhash64("row"))


def cycled_weights(docs: DataFrame, source: str, cycle: tuple[float, ...]) -> DataFrame:
    """(source, weight): the weights of ``cycle`` dealt in turn to the sources of ``docs`` by name, null last."""
    names = with_row_key(docs.select(F.col(source).alias("source")).distinct(), "place", ["source"])
    turn = F.pmod(F.col("place") - 1, F.lit(len(cycle))).cast("int")
    return names.select("source", F.get(F.array(*map(F.lit, cycle)), turn).alias("weight"))
