"""Streaming jobs over arriving billing files; see the package docstring for the overview."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trueledger.functions import COMPLETED, parse_double, parse_iso_date, utc_day_start_micros
from trueledger.plans.feeds import BILLING_COLUMNS, clean_billing, money_sum
from trueledger.plans.quality import RECONCILED_COLUMNS, daily_rollup, reconcile_aggregates
from trueledger.sources import ingest_with_lineage

# Declared types of the delivered billing files; streams never infer a schema.
BILLING_SCHEMA = (
    "transaction_id bigint, customer_id bigint, amount string, transaction_date string, "
    "status string, store_id bigint, received_at timestamp"
)

# Bytes of new files that one micro-batch takes on.
BATCH_BYTES = 64 << 30


def billing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Billing files arriving under ``source`` (a directory or a glob) as a stream.

    A micro-batch takes ``max_files_per_trigger`` files or, without that, about ``BATCH_BYTES``,
    so the first run over a long history goes through it in steps.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(BILLING_SCHEMA).option(*limit).parquet(source)


def _run(writer, path: str | None = None) -> StreamingQuery:
    """Processes everything available, then stops; raises if the query failed."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_ingest(stream: DataFrame, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Appends each arriving row, unchanged and with ``_ingested_at`` and ``_source_file``, to
    the bronze Parquet table. The file sink and the checkpoint make the append exactly once
    across stops and restarts."""
    landed = ingest_with_lineage(stream)
    writer = landed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(writer, bronze_path)


# Columns that settle which of several rows with the same arrival time is kept, compared as
# text, greatest first, nulls lowest.
DEDUP_TIE_COLUMNS = ["amount", "status", "transaction_date", "customer_id", "store_id"]


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Per transaction id of a batch, the row with the smallest ``received_at``; ties go to
    the greatest tie columns as text, nulls lowest. A ``max_by`` aggregate, combined per task
    before the shuffle."""
    rank = F.struct(
        F.negative(F.unix_micros("received_at")).alias("_t"),
        *[x for c in DEDUP_TIE_COLUMNS for x in (F.col(c).isNotNull().alias(f"_{c}_nn"), F.col(c).cast("string").alias(f"_{c}"))],
    )
    best = (
        batch.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(F.struct(*BILLING_COLUMNS), rank).alias("_row"))
    )
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in BILLING_COLUMNS])


def stream_dedup_first_arrival(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Stores each micro-batch's first arrival per transaction id in ``out_path/batch_id=<n>``;
    :func:`kept_first_arrivals` gives the first of all.

    Which row came first is settled when reading, so re-deliveries are recognised however late
    they come and in whatever order files arrive. A repeated micro-batch replaces its own output.
    """
    write = _batch_writer(out_path)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write(first_arrivals(batch), batch_id))
    return _run(writer.option("checkpointLocation", checkpoint))


def kept_first_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The first arrival of each transaction id over all stored micro-batches."""
    return first_arrivals(spark.read.parquet(path))


def _batch_writer(path: str):
    """Writes each micro-batch to its own ``batch_id=<n>`` directory, replacing it, so a
    micro-batch repeated after a failure rewrites the same output (idempotent)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_revisions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """From a log of per-batch revisions, the rows of the latest batch that revised each key."""
    log = spark.read.parquet(path)
    last = log.groupBy(*keys).agg(F.max("batch_id").alias("_last"))
    cond = [log[k].eqNullSafe(last[k]) for k in keys] + [log["batch_id"] == last["_last"]]
    return log.join(last, cond, "left_semi").drop("batch_id")


def stream_daily_store_revenue(stream: DataFrame, root: str, checkpoint: str, lateness_days: int = 3) -> StreamingQuery:
    """Completed revenue and transactions per store and sale day, counting rows that arrive
    before the start of the ``lateness_days + 1``-th UTC day after the sale.

    Each micro-batch's sums go to ``root/sums/batch_id=<n>``; :func:`accumulated_revenue` adds
    them up. There is no state and no watermark, so a sale dated in the future can't make later
    rows late, and the result doesn't depend on how rows fall into micro-batches.
    """
    d, amount = parse_iso_date("transaction_date"), parse_double("amount")
    counted = stream.filter(
        (F.col("status") == COMPLETED)
        & d.isNotNull()
        & amount.isNotNull()
        & (F.unix_micros("received_at") < utc_day_start_micros(d, lateness_days + 1))
    ).select("store_id", d.alias("transaction_date"), amount.alias("amount"))
    write = _batch_writer(f"{root}/sums")

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("store_id", "transaction_date").agg(money_sum("amount").alias("revenue"), F.count("*").alias("transactions"))
        write(sums, batch_id)

    return _run(counted.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))


def accumulated_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and transactions per store and sale day over all micro-batches."""
    sums = spark.read.parquet(f"{root}/sums").groupBy("store_id", "transaction_date")
    return sums.agg(money_sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"))


def stream_orphan_alerts(stream: DataFrame, crm: DataFrame, alerts_path: str, checkpoint: str) -> StreamingQuery:
    """Appends one alert per arriving billing row whose customer is null or unknown to the
    CRM, exactly once across restarts. The CRM side is a static table reduced to distinct
    ids; the join is stateless."""
    ids = crm.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    alerts = (
        stream.join(ids, "customer_id", "left")
        .filter(F.col("_known").isNull())
        .select(
            "transaction_id",
            "customer_id",
            "store_id",
            "received_at",
            F.when(F.col("customer_id").isNull(), F.lit("null_customer")).otherwise(F.lit("unknown_customer")).alias("reason"),
        )
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(writer, alerts_path)


def stream_kpi_reconciliation(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keeps the billing side of the store-day reconciliation up to date as billing arrives.

    Each micro-batch's completed, dated rows are landed under ``root/landed``, partitioned by
    sale month and batch (a repeated batch overwrites only its own partitions). The rows are
    range-partitioned on (sale day, store) before the write, so a month with many rows is
    written by many tasks, and sorted by sale day inside each file. The store-days the batch
    touches are then rolled up again from the landed rows: partition pruning keeps only the
    sale months the batch touched, and a per-month range of sale days, checked against the
    Parquet row-group statistics, skips the other days. The work per batch thus follows the
    days it touches, not the history. Revised roll-ups go to ``root/revisions``;
    :func:`current_reconciliation` compares the latest ones with the analytics rows of the
    moment, so late rows of either feed revise the flags.
    """
    spark = stream.sparkSession
    keys = ["store_id", "date"]

    def land_and_roll_up(sales: DataFrame, batch_id: int) -> None:
        (
            sales.repartitionByRange("transaction_date", "store_id")
            .sortWithinPartitions("sale_month", "batch_id", "transaction_date", "store_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_month", "batch_id")
            .parquet(f"{root}/landed")
        )
        touched = sales.select("store_id", F.col("transaction_date").alias("date")).distinct()
        # One row per sale month of the batch: bounded by the lateness of arrivals, not by the
        # data volume.
        spans = sales.groupBy("sale_month").agg(
            F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")
        ).collect()
        if not spans:
            return
        in_span = F.lit(False)
        for s in spans:
            in_span = in_span | ((F.col("sale_month") == F.lit(s.sale_month)) & F.col("transaction_date").between(s.lo, s.hi))
        # Only the folders of the touched sale months are listed and read, not all history.
        month_dirs = [f"{root}/landed/sale_month={s.sale_month.isoformat()}" for s in spans]
        landed = (
            spark.read.option("basePath", f"{root}/landed")
            .parquet(*month_dirs)
            .filter((F.col("batch_id") <= batch_id) & in_span)
            .drop("sale_month", "batch_id")
        )
        rollup = daily_rollup(landed).join(touched, keys, "left_semi")
        rollup.write.mode("overwrite").parquet(f"{root}/revisions/batch_id={batch_id}")

    def process(batch: DataFrame, batch_id: int) -> None:
        sales = (
            clean_billing(batch)
            .filter((F.col("status") == COMPLETED) & F.col("transaction_date").isNotNull())
            .withColumns({"sale_month": F.trunc("transaction_date", "month"), "batch_id": F.lit(batch_id)})
        )
        # The batch is used by several actions (landing, its day spans, the touched days);
        # kept for this micro-batch only, and recomputed from the source files if lost.
        sales = sales.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            land_and_roll_up(sales, batch_id)
        finally:
            sales.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer)


def current_reconciliation(spark: SparkSession, root: str, analytics: DataFrame) -> DataFrame:
    """Reconciliation of every store-day: the latest billing roll-up of each day against all
    analytics rows given, whenever either arrived."""
    keys = ["store_id", "date"]
    rollup = latest_revisions(spark, f"{root}/revisions", keys).select(
        *keys, "billing_total_customers", "billing_total_revenue", "billing_avg_transaction"
    )
    reported = analytics.select(*keys, "total_customers", "total_revenue", "avg_transaction")
    return reconcile_aggregates(reported, rollup, keys).select(*RECONCILED_COLUMNS)
