"""Word counts over text lines, exact and approximate.

Counting is a hash aggregation with a map-side partial step, so the hot word
(a fifth of all tokens) costs one row per task in the shuffle. The
approximate forms use mergeable sketches (HyperLogLog++ and a frequent-items
sketch) whose partial states are small and fixed in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup.functions.text import tokens

# Relative standard error of the distinct-word estimate (0.5%: a 2% error is
# four standard errors away).
DISTINCT_RSD = 0.005
# Items a frequent-items sketch tracks per partial state. Its count error is
# a few parts in ten thousand of the token total.
TOP_ITEMS_TRACKED = 20_000


def tokenize(lines: DataFrame, value: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per token: line id, 1-based position and word."""
    return lines.select(F.col(id_col), F.posexplode(tokens(F.col(value)))).select(
        F.col(id_col), (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("word"))


def words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Just the words of every line, one row each."""
    return lines.select(F.explode(tokens(F.col(value))).alias("word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    return words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in ascending byte order."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    from topup.operators.rankings import rank_within
    ranked = rank_within(top.withColumn("_one", F.lit(1)), ["_one"], [F.desc("n"), F.asc("word")])
    return ranked.select("rank", "word", "n")


def approx_distinct_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Estimated distinct words, with the exact token count."""
    return words(lines, value).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"))


def approx_top_words(lines: DataFrame, k: int = 20, value: str = "value") -> DataFrame:
    """The ``k`` most frequent words with estimated counts, from one sketch."""
    sketch = words(lines, value).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {TOP_ITEMS_TRACKED})").alias("_top"))
    return sketch.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("bigint").alias("n"))


def trending_words(lines: DataFrame, k: int = 20, value: str = "value") -> DataFrame:
    """Each day's ``k`` words that stand out most against the seven calendar days before.

    The score is the log-likelihood ratio of the word's count on the day and before, given how many words
    both periods have; only words with a larger share than before take part. The empty word is left out.
    Days with no words in the seven before give no rows. Lines are counted per day and word first, so a
    frequent word costs one row per task and day.
    """
    daily = (lines.select(F.to_date("received_at").alias("day"), F.explode(tokens(F.col(value))).alias("word"))
             .where(F.col("word") != "").groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")))
    number = F.unix_date("day")
    before = F.sum("n").over(Window.partitionBy("word").orderBy(number).rangeBetween(-7, -1))
    counts = daily.withColumn("before", F.coalesce(before, F.lit(0)))
    days = daily.groupBy("day").agg(F.sum("n").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.orderBy(number).rangeBetween(-7, -1))).where(F.col("_before") > 0)

    def exact(name):
        return F.col(name).cast("decimal(18,0)")

    both = (F.col("n") + F.col("before")) / (F.col("_n") + F.col("_before"))
    earlier = F.when(F.col("before") > 0, F.col("before") * F.ln(F.col("before") / (F.col("_before") * both))).otherwise(0.0)
    score = 2 * (F.col("n") * F.ln(F.col("n") / (F.col("_n") * both)) + earlier)
    trending = counts.join(days, "day").where(exact("n") * exact("_before") > exact("before") * exact("_n"))
    order = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return (trending.withColumn("score", score).withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("day", "rank", "word", "n", "before", "score"))
