"""The long-running jobs: recharge KPIs, single-metric ratios, province ranking, word counts.

Every job is a Structured Streaming query (or two) over a record or line
stream. Running totals live in Spark's checkpointed state store; each
micro-batch publishes the rows it changed as absolute values, so a restart on
the same checkpoint, or a batch run again after a failure, leaves the published
totals exactly right. No watermark closes a KPI bucket: a record of any age
updates its own request-time bucket.

Output folders under a job's ``out`` folder:

- ``kpis``: typed all-grains rows (grain, bucket columns, measures), a published table
- ``counters``: the store layout (key, field, value, written_at), including
  province leaderboards with the score as text, a published table
- ``quarantine``: rejected records with their reason
- ``offsets``: per batch and partition, the offsets read
- ``ratios``: typed rows of the single-metric job
- ``scores``: typed rows of the province ranking job
- ``words``: per-batch or running word counts
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topup.operators import audits, kpis, layouts, words
from topup.operators.joins import province_join, size_checked_broadcast
from topup.operators.records import classified_records, facts_of, rejects_of
from topup.schemas import DEFAULT_KEY_PREFIX, RECHARGE_SERVICE, SUCCESS_CODE
from topup.sinks import store
from topup.sinks.key_value import KeyValueStore
from topup.sinks.published import PublishedTable

TWO_SECONDS = "2 seconds"

BatchHook = Callable[[int], None]

KPI_KEY = ("grain", "day", "hour", "minute", "province_code")
MEASURES = ("total", "success", "amount", "latency_ms")

# Batches after which a job compacts the tables it publishes.
COMPACT_EVERY = 200

# Held while the session's number of shuffle partitions differs for the start of a query.
_starting = threading.Lock()


@dataclass
class JobSettings:
    """What every job needs besides its input.

    ``trigger`` is a processing-time interval such as ``"2 seconds"``, or
    ``"available-now"`` for a bounded run over what the source holds now.
    ``after_write`` is called with the batch id once a batch's outputs are
    written and before the batch is committed. ``key_value`` is a further store
    that the KPI job publishes to. With ``continue_published`` a KPI job that
    starts on a new checkpoint adds to the totals published so far, for instance
    by a backfill, and its input must begin where those end.

    ``state_partitions`` is the most partitions that a job's running totals are spread over; a
    session with fewer shuffle partitions keeps its number. Every task of a stateful query reports
    to the driver on each of them, so what the driver receives grows with their square. A checkpoint
    keeps the number it was first started with.
    """
    out: str
    checkpoint: str
    trigger: str = TWO_SECONDS
    prefix: str = DEFAULT_KEY_PREFIX
    service: str = RECHARGE_SERVICE
    success_code: str = SUCCESS_CODE
    after_write: BatchHook | None = None
    key_value: KeyValueStore | None = None
    continue_published: bool = False
    state_partitions: int = 64
    queries: list = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    def checkpoint_of(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"


@contextmanager
def at_most_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Let queries that start meanwhile shuffle into at most ``most`` partitions."""
    name = "spark.sql.shuffle.partitions"
    with _starting:
        usual = spark.conf.get(name)
        spark.conf.set(name, str(min(int(usual), most)))
        try:
            yield
        finally:
            spark.conf.set(name, usual)


def start_query(df: DataFrame, name: str, settings: JobSettings, handler, mode: str = "update"
                ) -> StreamingQuery:
    """Start a query that hands its batches to ``handler``; one in append mode keeps no state."""
    def run(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        if settings.after_write:
            settings.after_write(batch_id)

    writer = (df.writeStream.queryName(f"{name}-{abs(hash(settings.checkpoint)) % 10**8}")
              .outputMode(mode).foreachBatch(run)
              .option("checkpointLocation", settings.checkpoint_of(name)))
    if settings.trigger == "available-now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.trigger)
    if mode == "append":
        q = writer.start()
    else:
        with at_most_partitions(df.sparkSession, settings.state_partitions):
            q = writer.start()
    settings.queries.append(q)
    return q


def on_persisted(batch: DataFrame, fn) -> None:
    """Run ``fn`` on a cached, non-empty batch.

    One ``count`` computes the batch (and its state updates) once into the
    cache; the writes in ``fn`` then read the cache. An empty batch
    publishes nothing.
    """
    batch.persist()
    try:
        if batch.count() > 0:
            fn(batch)
    finally:
        batch.unpersist()


def kpi_table(spark, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out.rstrip('/')}/kpis", KPI_KEY)


def counter_table(spark, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out.rstrip('/')}/counters", ("key", "field"))


def _counters(entries: DataFrame, batch_id: int) -> DataFrame:
    return entries.select("key", "field", F.col("value").cast("string"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                          F.current_timestamp().alias("written_at"))


def publish_batch(table: PublishedTable, rows: DataFrame, settings: JobSettings, batch_id: int) -> int | None:
    """Publish a batch's rows under the name of the job's checkpoint; now and then, compact."""
    number = table.publish(rows, settings.checkpoint, batch_id)
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        table.rewrite()
    return number


def opening_totals(spark, settings: JobSettings) -> DataFrame | None:
    """The totals that a job with ``continue_published`` adds to, as they stood at its first start."""
    root = settings.checkpoint_of("opening")
    if settings.continue_published and not store.current_version(spark, root):
        store.write_version(spark, kpi_table(spark, settings.out).read(), root)
    return store.read_current(spark, root) if store.current_version(spark, root) else None


def add_opening(rows: DataFrame, opening: DataFrame | None) -> DataFrame:
    """Running totals plus those of the same buckets at the start."""
    if opening is None:
        return rows
    before = opening.select(F.struct(*KPI_KEY).alias("bucket"), *(F.col(m).alias(f"_{m}") for m in MEASURES))
    return rows.withColumn("bucket", F.struct(*KPI_KEY)).join(before, "bucket", "left").select(
        *KPI_KEY, *((F.col(m) + F.coalesce(f"_{m}", F.lit(0))).cast(rows.schema[m].dataType).alias(m)
                    for m in MEASURES))


def with_codes_of_same_name(named: DataFrame, current: DataFrame) -> DataFrame:
    """A batch's changed rows and the current ones of other codes whose province name changed."""
    touched = named.where("grain = 'province'").select("day", "province").distinct()
    return named.where("grain != 'province'").unionByName(
        current.where("grain = 'province'").join(touched, ["day", "province"], "left_semi").select(named.columns))


def start_intake(records: DataFrame, settings: JobSettings) -> StreamingQuery:
    """Audit and quarantine each batch of the record stream, before any filtering.

    Writes the offsets read per partition for every batch with records, and
    the rejected records with their reason. Stateless.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            store.write_batch(audits.offset_ranges(b), settings.path("offsets"), batch_id,
                              skip_empty=False)
            c = classified_records(b, service=settings.service,
                                   success_code=settings.success_code)
            store.write_batch(rejects_of(c, dedupe=False), settings.path("quarantine"), batch_id,
                              skip_empty=False)
        on_persisted(batch, work)

    return start_query(records, "intake", settings, handle, mode="append")


def start_kpis(records: DataFrame, dimension: DataFrame, settings: JobSettings,
               grains=kpis.GRAINS) -> StreamingQuery:
    """The canonical KPI job: all grains from one read of each batch.

    One grouping-sets aggregate keeps the day, hour, minute and province
    totals; each batch names the changed province rows from the broadcast
    dimension and publishes typed rows, store counters and leaderboards.
    """
    facts = facts_of(classified_records(records, service=settings.service,
                                        success_code=settings.success_code), dedupe=False)
    totals = kpis.all_grains(facts, grains)

    spark = records.sparkSession
    published, counters = kpi_table(spark, settings.out), counter_table(spark, settings.out)
    opening = opening_totals(spark, settings)
    names = size_checked_broadcast(dimension)
    shared_names = not dimension.groupBy("province").count().where("count > 1").isEmpty()

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(named: DataFrame) -> None:
            change = publish_batch(published, named, settings, batch_id)
            if change is None:
                return
            if shared_names:
                named = with_codes_of_same_name(named, published.read())
            entries = layouts.kpi_key_layout(named, settings.prefix)
            boards = layouts.leaderboard_entries(named, settings.prefix)
            publish_batch(counters, _counters(entries.unionByName(store.board_entries_as_counters(boards)), batch_id),
                     settings, batch_id)
            if settings.key_value:
                settings.key_value.publish(entries, boards, change)
        # Named before it is cached, so that the dimension is sent once per batch, not per output.
        on_persisted(kpis.with_names(add_opening(batch, opening), names), work)

    return start_query(totals, "kpis", settings, handle)


def start_kpi_job(records: DataFrame, dimension: DataFrame, settings: JobSettings
                  ) -> list[StreamingQuery]:
    """Intake audit and KPIs over the same record stream."""
    return [start_intake(records, settings), start_kpis(records, dimension, settings)]


def start_ratio_job(records: DataFrame, settings: JobSettings) -> StreamingQuery:
    """The single-metric job: daily, hourly and per-minute metrics with their ratios.

    Ratios are computed from the current totals whenever a bucket changes,
    never added to a stored value.
    """
    facts = facts_of(classified_records(records, service=settings.service,
                                        success_code=settings.success_code), dedupe=False)
    totals = kpis.all_grains(facts, ("day", "hour", "minute"))
    counters = counter_table(records.sparkSession, settings.out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            rows = kpis.metric_ratio_rows(b)
            store.write_batch(rows, settings.path("ratios"), batch_id, skip_empty=False)
            publish_batch(counters, _counters(layouts.ratio_entries(rows, settings.prefix), batch_id), settings, batch_id)
        on_persisted(batch, work)

    return start_query(totals, "ratios", settings, handle)


def start_province_ranking_job(records: DataFrame, dimension: DataFrame,
                               settings: JobSettings) -> StreamingQuery:
    """Orders and successes per day and province name, service matched ignoring case.

    Facts of unknown provinces are dropped by a stream-static join to the
    broadcast dimension. Scores are published to two leaderboards whose
    member is the day followed by the province name.
    """
    facts = facts_of(classified_records(records, ignore_case=True, service=settings.service,
                                        success_code=settings.success_code), dedupe=False)
    joined = province_join(facts, dimension)
    scores = joined.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("total"), F.sum("success").cast("bigint").alias("success"))
    counters = counter_table(records.sparkSession, settings.out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            store.write_batch(b, settings.path("scores"), batch_id, skip_empty=False)
            member = F.concat("day", "province")
            boards = b.select(F.explode(F.array(
                F.struct(F.lit(f"{settings.prefix}-province-allrecharge").alias("key"),
                         member.alias("member"), F.col("total").cast("double").alias("score")),
                F.struct(F.lit(f"{settings.prefix}-province-succ").alias("key"),
                         member.alias("member"), F.col("success").cast("double").alias("score")),
            )).alias("_b")).select("_b.*")
            publish_batch(counters, _counters(store.board_entries_as_counters(boards), batch_id), settings, batch_id)
        on_persisted(batch, work)

    return start_query(scores, "scores", settings, handle)


def start_kpi_grain(records: DataFrame, grain: str, settings: JobSettings) -> StreamingQuery:
    """Running totals of one grain ('day', 'hour' or 'minute'), changed buckets only."""
    facts = facts_of(classified_records(records, service=settings.service,
                                        success_code=settings.success_code), dedupe=False)
    totals = kpis.kpi_by(facts, grain)

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_persisted(batch, lambda b: store.write_batch(b, settings.path(grain), batch_id,
                                                      skip_empty=False))

    return start_query(totals, grain, settings, handle)


def start_batch_word_count(lines: DataFrame, settings: JobSettings,
                           preview_rows: int = 10) -> StreamingQuery:
    """Word counts within each batch, nothing carried over; prints a preview per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = words.word_count(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))

        def work(c: DataFrame) -> None:
            store.write_batch(c.drop("batch_id"), settings.path("words"), batch_id,
                              skip_empty=False)
            c.select("batch_id", "word", "n").show(preview_rows, truncate=False)
        on_persisted(counts, work)

    return start_query(lines, "words", settings, handle, mode="append")


def start_running_word_count(lines: DataFrame, settings: JobSettings,
                             key: str = "Streaming-wc") -> StreamingQuery:
    """Cumulative word counts in the state store, published under one store key."""
    counts = words.word_count(lines)
    counters = counter_table(lines.sparkSession, settings.out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_persisted(batch, lambda b: publish_batch(counters, _counters(layouts.word_entries(b, key), batch_id),
                                             settings, batch_id))

    return start_query(counts, "words", settings, handle)


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for bounded (available-now) queries; a failure of any stops the rest and is raised."""
    try:
        for q in queries:
            q.awaitTermination()
        for q in queries:
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


# Reading the published outputs back.

def kpi_rows(spark, out: str) -> DataFrame:
    """Current all-grains rows published by the KPI job."""
    return kpi_table(spark, out).read()


def counter_rows(spark, out: str) -> DataFrame:
    """The current counters a job published, one row per key and field."""
    return counter_table(spark, out).read()
