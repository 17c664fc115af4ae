"""Streaming jobs: signal ingest and labelling, pattern statistics, outcome merge,
exchange decoding, feed capture and feed health.

Each ``start_*`` function builds the stream, starts it and returns the
``StreamingQuery``.  Pass ``trigger={"availableNow": True}`` to process what
has arrived and stop, or e.g. ``{"processingTime": "1 minute"}`` to run
continuously.

Re-sent copies are dropped with streaming de-duplication on the natural key
(signal, report or message id).  Copies can arrive any time later, so by
default the de-duplication state keeps every key, in RocksDB stores on disk
unless the session names another state store.  Pass ``dedupe_horizon`` to bound
the state when copies are known to arrive within that time.  Late rows are never
dropped: aggregations keep their state without a watermark, so a capture that
arrives hours late still counts in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.clock import instant
from tradelens.functions.metrics import finish_metrics, metric_partials
from tradelens.operators import feed, orders, prepare, scoring
from tradelens.operators.outcome_store import merge_reports
from tradelens.sources.tables import SCHEMAS
from tradelens.streaming.sinks import write_epoch

PROCESSED_COLUMNS = (*prepare.TYPED_COLUMNS, *prepare.CALENDAR_COLUMNS, "RRR", "SuccessProbability", "u",
                     "Outcome", "ResultPips")

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: To count its keys, a store looks up each one again when it is written and when a restart loads it; so they aren't counted,
#: and the progress of a stream doesn't tell the size of its state.  Spark's log of changes stays off: it writes each key once more,
#: and a restart puts them all in again one by one instead of loading the files of the store.
DISK_STATE = {STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
              "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def read_arrivals(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with the declared schema of ``table``."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _dedupe(df: DataFrame, key: str, time_col: str, horizon: str | None) -> DataFrame:
    """Drop re-sent copies by ``key``; with ``horizon``, forget keys older than it.

    Watermarks need a zoned timestamp, so the zone-less arrival time is read
    in the session zone for that purpose only.
    """
    if horizon is None:
        return df.dropDuplicates([key])
    timed = df.withColumn("_arrival", F.col(time_col).cast("timestamp"))
    return timed.withWatermark("_arrival", horizon).dropDuplicatesWithinWatermark([key]).drop("_arrival")


def _start(writer, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def _start_with_keys(spark: SparkSession, writer, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Start a stream whose state keeps every key seen, on disk, as the keys of a long log outgrow the executors' memory.

    A stream takes the session's settings when it starts, so they are put back afterwards.  A state store that the session
    names itself is left alone, and a restarted stream goes on with the store that its checkpoint was made with.
    """
    if spark.conf.get(STATE_STORE, None):
        return _start(writer, checkpoint_dir, trigger)
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    try:
        for name, value in DISK_STATE.items():
            spark.conf.set(name, value)
        return _start(writer, checkpoint_dir, trigger)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def typed_signal_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                        dedupe_horizon: str | None = None) -> DataFrame:
    """Arriving log rows, typed, one per signal id.

    Copies are dropped first: that spreads the rows of a few large files over all tasks, which then share the parsing.
    """
    raw = read_arrivals(spark, source_dir, "signal_log", max_files_per_trigger)
    return prepare.type_signals(_dedupe(raw, "signal_id", "logged_at", dedupe_horizon))


def start_signal_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        trigger: dict, max_files_per_trigger: int | None = None,
                        dedupe_horizon: str | None = None) -> StreamingQuery:
    """Append newly arrived signals, typed and de-duplicated, to the signal table.

    The Parquet file sink records committed batches in the table's own
    metadata log, so a restarted job neither loses nor repeats rows.
    """
    typed = typed_signal_stream(spark, source_dir, max_files_per_trigger, dedupe_horizon)
    w = typed.select(*prepare.TYPED_COLUMNS).writeStream.format("parquet").outputMode("append") \
        .option("path", table_dir)
    return _start_with_keys(spark, w, checkpoint_dir, trigger)


def labelled_signal_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                           dedupe_horizon: str | None = None) -> DataFrame:
    """Arriving signals, typed, enriched and labelled exactly as in batch."""
    typed = typed_signal_stream(spark, source_dir, max_files_per_trigger, dedupe_horizon)
    return scoring.label_signals(prepare.enrich_signals(typed))


def start_signal_labelling(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           trigger: dict, max_files_per_trigger: int | None = None,
                           dedupe_horizon: str | None = None) -> StreamingQuery:
    """Append newly arrived signals with their score, label and pips to the processed table.

    The draw is keyed by the signal id, so a signal gets the same label
    whatever its batch, arrival order or restarts.
    """
    lab = labelled_signal_stream(spark, source_dir, max_files_per_trigger, dedupe_horizon)
    w = lab.select(*PROCESSED_COLUMNS).writeStream.format("parquet").outputMode("append") \
        .option("path", table_dir)
    return _start_with_keys(spark, w, checkpoint_dir, trigger)


def start_pattern_stats(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        trigger: dict, max_files_per_trigger: int | None = None,
                        dedupe_horizon: str | None = None, keys: tuple[str, ...] = ("EventType",)) -> StreamingQuery:
    """Keep the statistics of all distinct signals seen so far, per pattern (or other ``keys``).

    The state holds the partial sums of each group; after every batch the
    whole (small) table is written as that batch's snapshot, and
    `tradelens.streaming.sinks.latest_snapshot` reads the newest one.  Rows
    with a NULL key form no group.
    """
    lab = labelled_signal_stream(spark, source_dir, max_files_per_trigger, dedupe_horizon)
    for k in keys:
        lab = lab.where(F.col(k).isNotNull())
    agg = lab.groupBy(*keys).agg(*metric_partials())

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(finish_metrics(batch, list(keys)), table_dir, epoch_id)

    w = agg.writeStream.outputMode("complete").foreachBatch(sink)
    return _start_with_keys(spark, w, checkpoint_dir, trigger)


def start_outcome_merge(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                        trigger: dict, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge arriving outcome reports into the stored table of current outcomes.

    The table recognises reports that it has, so the stream needs no state of its own, copies may arrive at any
    time, and a batch that is replayed after a stop changes nothing.  Read it with
    `tradelens.operators.outcome_store.read_outcomes`.
    """
    reports = read_arrivals(spark, source_dir, "signal_outcomes", max_files_per_trigger)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_reports(spark, store_dir, batch)

    return _start(reports.writeStream.foreachBatch(merge), checkpoint_dir, trigger)


def start_exchange_acks(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        trigger: dict, max_files_per_trigger: int | None = None,
                        dedupe_horizon: str | None = None) -> StreamingQuery:
    """Append every newly logged exchange with its kind, status and ticket.

    Decoding is stateless; an exchange delivered twice is dropped by
    ``msg_id``, and the Parquet file sink commits each batch exactly once.
    """
    log = _dedupe(read_arrivals(spark, source_dir, "exchange_log", max_files_per_trigger),
                  "msg_id", "sent_at", dedupe_horizon)
    w = orders.reconcile(log).writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return _start_with_keys(spark, w, checkpoint_dir, trigger)


def start_feed_capture(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       trigger: dict, max_files_per_trigger: int | None = None,
                       dedupe_horizon: str | None = None) -> StreamingQuery:
    """Decode arriving feed replies into status, quote and bar tables.

    Re-captured messages are dropped by ``msg_id``.  Each batch is decoded once
    and written to the three tables (``status``, ``quotes``, ``bars`` under
    ``out_dir``) in that batch's partition, so a replayed batch replaces its
    own rows only.
    """
    captured = read_arrivals(spark, source_dir, "feed_replies", max_files_per_trigger)
    d = _dedupe(captured, "msg_id", "received_at", dedupe_horizon)
    dec = feed.decoded(d)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_epoch(feed.summary_table(batch), f"{out_dir}/status", epoch_id)
            write_epoch(feed.quote_table(batch), f"{out_dir}/quotes", epoch_id)
            write_epoch(feed.bar_table(batch), f"{out_dir}/bars", epoch_id)
        finally:
            batch.unpersist()

    w = dec.writeStream.outputMode("append").foreachBatch(sink)
    return _start_with_keys(spark, w, checkpoint_dir, trigger)


def start_feed_health(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      trigger: dict, max_files_per_trigger: int | None = None,
                      dedupe_horizon: str | None = None) -> StreamingQuery:
    """Keep hourly feed health counts current, late captures included.

    Copies are dropped by ``msg_id``.  The hourly counts live in state with no
    watermark, so a capture hours late still updates its own hour; changed
    hours are appended to a change log after every batch.
    """
    captured = read_arrivals(spark, source_dir, "feed_replies", max_files_per_trigger)
    d = _dedupe(captured, "msg_id", "received_at", dedupe_horizon)
    counts = feed.health_counts(feed.decoded(d))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, table_dir, epoch_id)

    w = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _start_with_keys(spark, w, checkpoint_dir, trigger)


def start_unanswered_commands(spark: SparkSession, commands_dir: str, replies_dir: str, table_dir: str,
                              checkpoint_dir: str, trigger: dict, max_files_per_trigger: int | None = None,
                              lateness: str = "1 minute") -> StreamingQuery:
    """Append each command that waited ten seconds without a reply to a table, once.

    ``commands_dir`` receives logged exchanges and ``replies_dir`` the times at which replies arrived; either may run ahead.
    A command is judged when both have gone past the end of its ten seconds by ``lateness``, which is also how far
    rows may arrive out of order.  Until then it waits in the state, so the state holds the last moments only.  A reply
    that comes later than ten seconds does not count.
    """
    commands = (read_arrivals(spark, commands_dir, "exchange_log", max_files_per_trigger).where("wait_response")
                .select("msg_id", "sent_at", orders.command_kind().alias("kind"), "command", instant("sent_at").alias("_sent"))
                .withWatermark("_sent", lateness))
    replies = (read_arrivals(spark, replies_dir, "exchange_times", max_files_per_trigger).where("replied_at IS NOT NULL")
               .select(F.col("msg_id").alias("_answered"), instant("replied_at").alias("_replied"))
               .withWatermark("_replied", lateness))
    in_time = F.expr(f"_answered = msg_id AND _replied >= _sent "
                     f"AND _replied <= _sent + INTERVAL {orders.REPLY_TIMEOUT_SECONDS:.0f} SECONDS")
    silent = commands.join(replies, in_time, "left_outer").where("_answered IS NULL")
    w = silent.select("msg_id", "sent_at", "kind", "command").writeStream.format("parquet").outputMode("append") \
        .option("path", table_dir)
    return _start(w, checkpoint_dir, trigger)
