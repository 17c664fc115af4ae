"""Streaming jobs end equal to their batch jobs, across restarts and re-sent copies."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from tradelens.operators import outcomes
from tradelens.operators.outcome_store import read_outcomes
from tradelens.plans import messages, signals
from tradelens.sources.tables import SCHEMAS, read_table
from tradelens.streaming import jobs
from tradelens.streaming.sinks import current_from_changelog, latest_snapshot

NOW = {"availableNow": True}


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(df, order_col):
    """Split rows into two waves at the median arrival; the second re-sends 50 rows of the first."""
    c = F.col(order_col)
    key = F.unix_micros(c.cast("timestamp")) if dict(df.dtypes)[order_col] == "timestamp_ntz" else c
    cut = df.select(F.percentile_approx(key, 0.5)).first()[0]
    first = df.where(key <= cut)
    return first.repartition(3), df.where(key > cut).unionByName(first.limit(50)).repartition(3)


def _run_twice(spark, df, order_col, scratch, start):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    first, second = _deliver(df, order_col)
    first.write.mode("append").parquet(landing)
    start(landing, out, ck).awaitTermination()
    second.write.mode("append").parquet(landing)
    start(landing, out, ck).awaitTermination()
    return out


def test_signal_ingest_and_pattern_stats(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    raw = read_table(spark, tables, "signal_log")
    out = _run_twice(spark, raw, "logged_at", f"{scratch}/a",
                     lambda s, o, c: jobs.start_signal_ingest(spark, s, o, c, NOW, 1, dedupe_horizon="3650 days"))
    _same(spark.read.parquet(out), signals.typed(spark, tables))
    out = _run_twice(spark, raw, "logged_at", f"{scratch}/b",
                     lambda s, o, c: jobs.start_pattern_stats(spark, s, o, c, NOW, 2))
    got = latest_snapshot(spark, out)
    want = signals.pattern_stats(spark, tables)
    cols = ["EventType", "total_trades", "wins", "losses"]
    _same(got.select(*cols), want.select(*cols))


def test_outcome_merge_and_feed_health(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    reports = read_table(spark, tables, "signal_outcomes")
    out = _run_twice(spark, reports, "reported_at", f"{scratch}/c",
                     lambda s, o, c: jobs.start_outcome_merge(spark, s, o, c, NOW, 1))
    _same(read_outcomes(spark, out), outcomes.current_outcomes(reports))
    replies = read_table(spark, tables, "feed_replies")
    out = _run_twice(spark, replies, "msg_id", f"{scratch}/d",
                     lambda s, o, c: jobs.start_feed_health(spark, s, o, c, NOW, 1))
    got = current_from_changelog(spark, out, ["hour_start"])
    _same(got.select(sorted(got.columns)), messages.feed_health_by_hour(spark, tables).select(sorted(got.columns)))


def test_keys_seen_are_kept_on_disk(spark, scratch):
    settings = {name: spark.conf.get(name, None) for name in jobs.DISK_STATE}
    log = spark.createDataFrame([], SCHEMAS["signal_log"])
    log.unionByName(spark.range(5).withColumnRenamed("id", "signal_id"), True).write.parquet(f"{scratch}/landing")
    jobs.start_signal_labelling(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", NOW).awaitTermination()
    progress = json.loads(spark.read.text(f"{scratch}/ck/offsets/0", wholetext=True).first()[0].splitlines()[1])
    assert progress["conf"][jobs.STATE_STORE].endswith("RocksDBStateStoreProvider")
    assert {name: spark.conf.get(name, None) for name in jobs.DISK_STATE} == settings


def test_each_key_is_looked_up_once(spark, scratch):
    log = spark.createDataFrame([], SCHEMAS["signal_log"])
    log.unionByName(spark.range(500).withColumnRenamed("id", "signal_id"), True).write.parquet(f"{scratch}/landing")
    query = jobs.start_signal_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", NOW)
    query.awaitTermination()
    lookups = [s["customMetrics"]["rocksdbGetCount"] for p in query.recentProgress for s in p["stateOperators"]]
    assert sum(lookups) == 500 and spark.read.parquet(f"{scratch}/out").count() == 500


def test_a_restart_loads_the_files_of_the_store(spark, scratch):
    log = spark.createDataFrame([], SCHEMAS["signal_log"])
    for wave in (spark.range(5), spark.range(3, 9)):
        log.unionByName(wave.withColumnRenamed("id", "signal_id"), True).write.mode("append").parquet(f"{scratch}/landing")
        jobs.start_signal_labelling(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", NOW).awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/out").select("signal_id").collect()) == list(range(9))
    kept = [path.name for path in Path(f"{scratch}/ck/state/0/0").iterdir()]
    assert {"1.zip", "2.zip"} <= set(kept) and not [name for name in kept if name.endswith(".changelog")]


def test_copies_are_dropped_before_parsing(spark, scratch):
    plan = jobs.typed_signal_stream(spark, scratch, dedupe_horizon=None)._jdf.queryExecution().analyzed().toString()
    assert plan.index("Project") < plan.index("Deduplicate") and "Project" not in plan[plan.index("Deduplicate"):]
