"""Bursts of uploads: storage notifications grouped into sessions per bucket and folder.

Notifications may arrive hours late and out of order, and all of them count, so no
watermark may close a session.  Each batch's records are stored by day, and only the
sessions near them are worked out anew, from those sessions' own records.  The table
of sessions is a log of changes by batch, so a replayed batch replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.config import Lake, ensure_checkpoint_dir
from vidlake.functions import utc_date
from vidlake.operators.snapshot import keep_greatest
from vidlake.sources.notifications import explode_records
from vidlake.streaming.jobs import _replace_batch, _replace_partitions, _run, table_stream

PLACE = ["bucket", "folder"]
RECORD_COLUMNS = ["event_id", "pos", *PLACE, "key", "event_time"]
RECORD_SCHEMA = "event_id long, pos int, bucket string, folder string, key string, event_time timestamp, batch_id long, day date"
SESSION_COLUMNS = [*PLACE, "started_at", "ended_at", "records", "objects"]
SESSION_SCHEMA = "bucket string, folder string, started_at timestamp, ended_at timestamp, records long, objects long, batch_id long"


def upload_records(events: DataFrame) -> DataFrame:
    """Records of notifications that have a key and a time, with the key's folder."""
    known = explode_records(events).where(F.col("key").isNotNull() & F.col("event_time").isNotNull())
    return known.withColumn("folder", F.regexp_extract("key", r"(?s)^(.*/)", 1)).select(*RECORD_COLUMNS)


def _starts(time: Column, last: Column, gap_minutes: float) -> Column:
    """Whether a time is more than the gap after the last one before it."""
    return last.isNull() | (F.unix_micros(time) - F.unix_micros(last) > F.lit(int(gap_minutes * 60_000_000)))


def upload_sessions(records: DataFrame, gap_minutes: float = 120) -> DataFrame:
    """Sessions of ``records`` per bucket and folder; a longer pause than the gap starts a new one.

    Records are first grouped within each day, so that a busy folder is spread
    over its days, and the days' pieces are then joined where they meet.
    """
    distinct = records.dropDuplicates(["event_id", "pos"]).withColumn("day", utc_date("event_time"))
    daily = Window.partitionBy(*PLACE, "day").orderBy("event_time")
    begun = distinct.withColumn("begins", _starts(F.col("event_time"), F.lag("event_time").over(daily), gap_minutes))
    # Records of one instant all see the first of them, as a range frame holds its peers.
    piece = F.max(F.when(F.col("begins"), F.col("event_time"))).over(daily)
    keys = begun.withColumn("piece", piece).groupBy(*PLACE, "piece", "key").agg(F.max("event_time").alias("last"), F.count("*").alias("n"))
    pieces = keys.groupBy(*PLACE, "piece").agg(F.max("last").alias("last"))
    along = Window.partitionBy(*PLACE).orderBy("piece")
    begun = pieces.withColumn("begins", _starts(F.col("piece"), F.lag("last").over(along), gap_minutes))
    named = begun.select(*[F.col(c).alias(f"of_{c}") for c in (*PLACE, "piece")], F.max(F.when(F.col("begins"), F.col("piece"))).over(along).alias("started_at"))
    same = F.lit(True)
    for c in (*PLACE, "piece"):
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return keys.join(named, same).groupBy(*PLACE, "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("records"), F.count_distinct("key").alias("objects")
    )


def current_sessions(log: DataFrame) -> DataFrame:
    """The sessions that a log of changes leaves: per start the last entry, unless it took the session away."""
    last = keep_greatest(log, [*PLACE, "started_at"], [F.col("batch_id")], ["ended_at", "records", "objects"])
    return last.where(F.col("ended_at").isNotNull()).select(*SESSION_COLUMNS)


def sessions_writer(lake: Lake, gap_minutes: float):
    """foreachBatch function: store a batch's records and update the sessions they join, extend or begin."""
    facts, sessions = lake.path("state", "upload_records"), lake.path("clean", "upload_sessions")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = upload_records(batch).checkpoint()
        if new.isEmpty():
            return
        _replace_partitions(new.withColumns({"batch_id": F.lit(batch_id), "day": utc_date("event_time")}), facts, "batch_id", "day")
        gap = F.make_dt_interval(mins=F.lit(int(gap_minutes)), secs=F.lit(gap_minutes % 1 * 60))
        log = spark.read.schema(SESSION_SCHEMA).parquet(sessions).where(F.col("batch_id") < batch_id)
        bursts = upload_sessions(new, gap_minutes).select(*[F.col(c).alias(f"new_{c}") for c in (*PLACE, "started_at", "ended_at")])
        meets = F.lit(True)
        for c in PLACE:
            meets = meets & F.col(c).eqNullSafe(F.col(f"new_{c}"))
        meets = meets & (F.col("started_at") <= F.col("new_ended_at") + gap) & (F.col("ended_at") >= F.col("new_started_at") - gap)
        touched = current_sessions(log).join(bursts, meets, "left_semi").checkpoint()
        reach = touched.agg(F.min("started_at"), F.max("ended_at")).select(utc_date("min(started_at)"), utc_date("max(ended_at)")).first()
        earlier = spark.read.schema(RECORD_SCHEMA).parquet(facts).where((F.col("batch_id") < batch_id) & F.col("day").between(F.lit(reach[0]), F.lit(reach[1])))
        held = touched.select(*[F.col(c).alias(f"of_{c}") for c in PLACE], "started_at", "ended_at")
        inside = F.col("event_time").between(F.col("started_at"), F.col("ended_at"))
        for c in PLACE:
            inside = inside & F.col(c).eqNullSafe(F.col(f"of_{c}"))
        again = upload_sessions(new.unionByName(earlier.join(held, inside, "left_semi").select(*RECORD_COLUMNS)), gap_minutes)
        gone = touched.select(*PLACE, "started_at", *[F.lit(None).cast(t).alias(c) for c, t in (("ended_at", "timestamp"), ("records", "long"), ("objects", "long"))])
        changes = again.select(*SESSION_COLUMNS, F.lit(1).alias("stays")).unionByName(gone.withColumn("stays", F.lit(0)))
        _replace_batch(keep_greatest(changes, [*PLACE, "started_at"], [F.col("stays")], ["ended_at", "records", "objects"]), sessions, batch_id)

    return write


def follow_upload_sessions(spark: SparkSession, folder: str, lake: Lake, gap_minutes: float = 120) -> DataFrame:
    """Consume every notification file that this lake's checkpoint hasn't yet, and return all sessions."""
    ensure_checkpoint_dir(spark)
    sessions = lake.path("clean", "upload_sessions")
    spark.createDataFrame([], SESSION_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(sessions)
    stream = table_stream(spark, folder, "arrival_events")
    _run(stream.writeStream.foreachBatch(sessions_writer(lake, gap_minutes)), lake.path("_checkpoints", "sessions"))
    return current_sessions(spark.read.schema(SESSION_SCHEMA).parquet(sessions))


def stream_upload_sessions(spark: SparkSession, folder: str, gap_minutes: float = 120) -> DataFrame:
    """Bursts of uploads per bucket and folder, from the stream of notifications; one burst then needs one refresh only."""
    lake = Lake.fresh(spark, "stream_upload_sessions")
    follow_upload_sessions(spark, folder, lake, gap_minutes)
    return follow_upload_sessions(spark, folder, lake, gap_minutes)
