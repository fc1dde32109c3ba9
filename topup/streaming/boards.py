"""Province leaderboards that stay ranked while records stream in.

Spark's state store counts each day's recharges by arrival hour and province. A day's boards follow
from these counts alone, which are as many as its hours times its provinces, however many records
there are. A batch ranks the boards of the days that it touched again and publishes the ranks that
differ from those published, so a record read out of order also corrects the boards after it.

Published tables under the job's ``out``: ``arrivals`` (the counts) and ``ranks`` (the rank changes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topup.operators.joins import province_join
from topup.operators.records import classified_records, of_status
from topup.sinks.published import PublishedTable
from topup.streaming.jobs import JobSettings, on_persisted, publish_batch, start_query

BOARD_KEY = ("day", "as_of", "province")
RANK_COLUMNS = ("total", "rank", "previous_rank")


def hourly_arrivals(named: DataFrame) -> DataFrame:
    """Recharges per day and province by the full UTC hour that ends the hour of their arrival."""
    as_of = F.expr("timestamp_micros((unix_micros(timestamp) div 3600000000 + 1) * 3600000000)")
    return named.groupBy("day", as_of.alias("as_of"), "province").agg(F.count(F.lit(1)).alias("arrived"))


def rank_changes(arrivals: DataFrame) -> DataFrame:
    """Each day's board at every hour with arrivals, reduced to the ranks that are new or differ
    from the board before. Ties go to the name that is later in byte order."""
    hours = arrivals.select("day", "as_of").distinct()
    listed = arrivals.groupBy("day", "province").agg(F.min("as_of").alias("_since"))
    boards = hours.join(listed, "day").where("as_of >= _since").join(arrivals, list(BOARD_KEY), "left")
    so_far = Window.partitionBy("day", "province").orderBy("as_of")
    board = Window.partitionBy("day", "as_of").orderBy(F.desc("total"), F.desc("province"))
    ranked = (boards.select(*BOARD_KEY, F.sum(F.coalesce("arrived", F.lit(0))).over(so_far).alias("total"))
              .withColumn("rank", F.row_number().over(board))
              .withColumn("previous_rank", F.lag("rank").over(so_far)))
    return ranked.where(~F.col("rank").eqNullSafe(F.col("previous_rank")))


def differing_rows(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """Rows to publish so that ``held`` becomes ``wanted``; a row to be taken back has no rank."""
    new = wanted.select(*BOARD_KEY, F.struct(*RANK_COLUMNS).alias("_new"))
    old = held.select(*BOARD_KEY, F.struct(*RANK_COLUMNS).alias("_old"))
    return (new.join(old, list(BOARD_KEY), "full").where(~F.col("_new").eqNullSafe(F.col("_old")))
            .select(*BOARD_KEY, "_new.*"))


def arrival_table(spark: SparkSession, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out.rstrip('/')}/arrivals", BOARD_KEY)


def rank_table(spark: SparkSession, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out.rstrip('/')}/ranks", BOARD_KEY)


def start_live_boards(records: DataFrame, dimension: DataFrame, settings: JobSettings) -> StreamingQuery:
    """Count the recharges of known provinces and publish the ranks that each batch changes.

    Codes that share a name are one province. The stream must deliver each record once.
    """
    spark = records.sparkSession
    classified = classified_records(records, service=settings.service, success_code=settings.success_code)
    facts = of_status(classified, "fact", ("day", "province_code", "timestamp"), dedupe=False)
    arrivals, ranks = arrival_table(spark, settings.out), rank_table(spark, settings.out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            publish_batch(arrivals, b, settings, batch_id)
            if ranks.last_batch(settings.checkpoint) >= batch_id:
                return
            days = b.select("day").distinct()
            wanted = rank_changes(arrivals.read().join(days, "day", "left_semi"))
            held = ranks.read().join(days, "day", "left_semi").where("rank IS NOT NULL") \
                if ranks.state()[0] else wanted.limit(0)
            publish_batch(ranks, differing_rows(wanted, held), settings, batch_id)
        on_persisted(batch, work)

    return start_query(hourly_arrivals(province_join(facts, dimension)), "boards", settings, handle)


def published_rank_changes(spark: SparkSession, out: str) -> DataFrame:
    return rank_table(spark, out).read().where("rank IS NOT NULL")
