"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

# Labelled rows that a model is fitted on, at most; they are picked by a hash of their doc_id.
MAX_TRAINING_ROWS = 20_000
BUCKETS = 1 << 20
# Letters at a word's start that count as a term of their own, so that unseen endings of a known stem are caught.
STEM_LETTERS = (4, 5)
# Terms enter the model if their share among toxic texts differs from the other texts' by so many standard errors.
MIN_DEVIATION = 5.0
# Two terms that look harmless alone enter it if so many of the toxic texts that are still missed hold both, and if
# their texts differ by so many standard errors. The limit is higher because there are more pairs than terms.
MIN_TOGETHER, PAIR_DEVIATION = 8, 9.0
FACTORS = 4


def terms(text: Column) -> Column:
    """The hashed terms of a text: its lower-cased words and their stems, as bucket numbers in strings."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    words = F.filter(words, lambda w: w != "")
    stems = [F.transform(words, lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LETTERS]
    return F.array_distinct(F.transform(F.concat(words, *stems),
                                        lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("string")))


def _deviation(total: int, toxic: float) -> Column:
    """How far the toxic share of ``n`` texts, ``k`` of them toxic, lies from that of all texts, in standard errors."""
    n, base = F.col("n"), toxic / total
    return (F.col("k") - n * F.lit(base)) / F.sqrt(n * F.lit(base * (1 - base)) * (1 - n / F.lit(total + 1)))


def _counted(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))


def telling_pairs(rows: DataFrame) -> list[str]:
    """Terms of ``rows`` (toxic, terms) that occur in pairs which tell toxic texts though neither term does."""
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if toxic < MIN_TOGETHER or toxic == total:
        return []
    leaning = (_counted(rows.select("toxic", F.explode("terms").alias("term")), "term")
               .where((F.col("k") >= MIN_TOGETHER) & (_deviation(total, toxic) >= 1)))
    held = (rows.withColumn("text", F.monotonically_increasing_id()).select("text", "toxic", F.explode("terms").alias("term"))
            .join(F.broadcast(leaning.select("term")), "term")  # at most one entry per bucket
            .groupBy("text", "toxic").agg(F.sort_array(F.collect_list("term")).alias("terms")))
    later = F.slice("terms", F.col("at") + 2, F.size("terms"))
    pairs = _counted(held.select("toxic", "terms", F.posexplode("terms").alias("at", "a"))
                     .select("toxic", "a", F.explode(later).alias("b")), "a", "b")
    found = pairs.where((F.col("k") >= MIN_TOGETHER) & (_deviation(total, toxic) >= PAIR_DEVIATION))
    return [r.term for r in found.select(F.explode(F.array("a", "b")).alias("term")).distinct().collect()]


class ToxicityModel:
    """Scores texts between 0 and 1.

    Words that insult, name a group or do neither are weighed one by one and in
    pairs: a factorization machine learns a weight for each term and a short
    vector whose dot products weigh every pair of terms that occur together.
    Terms enter the machine if they are telling alone, or in pairs that tell
    the toxic texts which a first fit misses.
    Without labelled rows of both classes every text gets the share of toxic
    rows, or 0 if there are none.
    """

    def __init__(self, vocabulary: list[str], machine, base: float):
        self.vocabulary, self.machine, self.base = vocabulary, machine, base

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
        """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) covers. Equal texts count once."""
        known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
            F.max("toxic").cast("double").alias("toxic"))
        picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)  # small enough to broadcast
        texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        rows = stored(texts.select(F.xxhash64("text").alias("key"), "toxic", terms(F.col("text")).alias("terms"))
                      .groupBy("key").agg(F.max("toxic").alias("toxic"), F.first("terms").alias("terms")),
                      "toxicity-rows")
        total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
        base = toxic / total if total else 0.0
        if toxic in (0, total):
            return cls([], None, base)

        # at most one entry per bucket, and few buckets deviate
        counts = _counted(rows.select("toxic", F.explode("terms").alias("term")), "term")
        vocabulary = [r.term for r in counts.where(F.abs(_deviation(total, toxic)) >= MIN_DEVIATION).where("n > 2")
                      .select("term").collect()]
        model = cls._trained(vocabulary, rows, base)
        missed = stored(model._scored(rows).where("score < 0.5").select("toxic", "terms"), "toxicity-missed")
        pairs = set(telling_pairs(missed)) - set(vocabulary)
        return cls._trained([*vocabulary, *pairs], rows, base) if pairs else model

    @classmethod
    def _trained(cls, vocabulary: list[str], rows: DataFrame, base: float) -> ToxicityModel:
        model = cls(sorted(vocabulary), None, base)
        if vocabulary:
            vectors = model._vectors(rows).select("features", F.col("toxic").alias("label")).cache()
            model.machine = FMClassifier(factorSize=FACTORS, maxIter=100, stepSize=0.1, regParam=1e-4,
                                         initStd=0.05, seed=7).fit(vectors)
            vectors.unpersist()
        return model

    def _vectors(self, rows: DataFrame) -> DataFrame:
        return CountVectorizerModel.from_vocabulary(
            self.vocabulary, inputCol="terms", outputCol="features").setBinary(True).transform(rows)

    def _scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with terms) and their score."""
        if self.machine is None:
            return rows.withColumn("score", F.lit(self.base))
        return self.machine.transform(self._vectors(rows)).select(
            *rows.columns, vector_to_array("probability")[1].alias("score"))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` as a struct ``row`` with a column ``score``. Empty and null texts are scored like texts without known terms."""
        row = docs.select(F.struct("*").alias("row"))
        if self.machine is None:
            return row.withColumn("score", F.lit(self.base))
        return self._scored(row.withColumn("terms", terms(F.col("row.text")))).select("row", "score")
