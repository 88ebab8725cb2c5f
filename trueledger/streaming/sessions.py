"""Visits of users, from a stream of their events.

A session window with a watermark would drop events that come too late. Here each micro-batch is stored, and
sessions are settled when reading: a late event counts, and joins two sessions when it closes the gap
between them, in whatever order the files arrive.

A busy user may hold a large share of all events. So events are first grouped per user and day, which
separate tasks do, and only these short stretches, a few dozen a day at most, are joined along the whole time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trueledger.session import job_root
from trueledger.streaming.jobs import _batch_writer, _run

GAP = "INTERVAL 30 MINUTES"


def utc_instant(events: DataFrame, column: str) -> Column:
    """``column`` as an instant; times without a zone are UTC."""
    time = F.col(column)
    if dict(events.dtypes)[column] == "timestamp_ntz":
        time = F.convert_timezone(F.lit("UTC"), F.current_timezone(), time).cast("timestamp")
    return time


def stream_events(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Stores the distinct events of each micro-batch that have a user and a time in ``path/batch_id=<n>``.

    A repeated micro-batch replaces its own output.
    """
    events = stream.select("user_id", utc_instant(stream, "ts").alias("ts"), "event_id", (F.col("event_type") == "purchase").alias("purchase"))
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    write = _batch_writer(path)
    writer = known.writeStream.foreachBatch(lambda batch, batch_id: write(batch.distinct(), batch_id))
    return _run(writer.option("checkpointLocation", checkpoint))


def _starts(rows: DataFrame, keys: list[str], begin: str, end: str, name: str) -> DataFrame:
    """Adds the ``begin`` of the first row in each row's stretch: rows that follow the end of all
    earlier ones by at most the gap."""
    order = Window.partitionBy(*keys).orderBy(begin, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col(begin) > reached + F.expr(GAP))
    opened = rows.withColumn("_opened", F.when(opens, F.col(begin)))
    return opened.withColumn(name, F.max("_opened").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_opened")


def event_sessions(events: DataFrame) -> DataFrame:
    """Sessions per user: first and last event, distinct events and distinct purchases."""
    days = events.withColumn("_day", F.floor(F.unix_micros("ts") / 86_400_000_000))
    days = _starts(days, ["user_id", "_day"], "ts", "ts", "_stretch")
    # A repeated event counts once in its session, also when its copies differ in time.
    ids = days.groupBy("user_id", "_stretch", "event_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.coalesce(F.bool_or("purchase"), F.lit(False)).alias("purchase")
    )
    stretches = ids.groupBy("user_id", "_stretch").agg(F.min("first").alias("_from"), F.max("last").alias("_to"))
    sessions = _starts(stretches, ["user_id"], "_from", "_to", "session_start").select("user_id", "_stretch", "session_start")
    per_event = ids.join(sessions, ["user_id", "_stretch"]).groupBy("user_id", "session_start", "event_id").agg(
        F.max("last").alias("last"), F.bool_or("purchase").alias("purchase")
    )
    return per_event.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count("event_id").alias("events"), F.count_if("purchase").alias("purchases")
    )


def stream_event_sessions_query(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Streams the files of ``events`` that are new and returns the sessions of all stored events."""
    base = root or job_root(spark, "stream_event_sessions", data_dir)
    files = f"{data_dir.rstrip('/')}/events*.parquet"
    stream = spark.readStream.schema(spark.read.parquet(files).schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(files)
    stream_events(stream, f"{base}/events", f"{base}/checkpoints/events")
    return event_sessions(spark.read.parquet(f"{base}/events"))


STREAM_EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
opened AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS o FROM e),
numbered AS (SELECT *, SUM(o) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM opened)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
"""
