"""Billing-side jobs: status audit, store trends, arrival lateness, per-customer spend,
duplicate and conflicting deliveries, integrity rules, volume and distribution drift,
approximate figures for very large volumes, and the combined trust score.

Billing is the largest feed and one marketplace customer holds about a tenth of it. Jobs
therefore aggregate billing before any join on ``customer_id`` (a per-customer count or sum is
combined map-side, so the hot customer leaves each task as one row), and row-level rules are
evaluated in a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.functions import (
    COMPLETED,
    KNOWN_STATUSES,
    month_start,
    parse_double,
    parse_iso_date,
    percent_of,
    utc_date,
    utc_day_start_micros,
)
from trueledger.operators.drift import (
    daily_moments,
    distribution_drift_from_daily,
    fill_calendar,
    rolling_zscore,
    volume_drift_from_daily,
)
from trueledger.operators.profile import table_profile
from trueledger.operators.quality import version_conflicts
from trueledger.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from trueledger.plans.feeds import BILLING_COLUMNS, clean_analytics, clean_billing, clean_crm, money_sum, read_feed
from trueledger.plans.quality import (
    CLEAN_BILLING_SQL,
    DAILY_KPI_RECONCILIATION_SQL,
    comparison_summary,
    daily_kpi_reconciliation,
    mismatch_summary,
)
from trueledger.session import cut_lineage, job_root
from trueledger.sources import LayerStore


def billing_status_audit(billing: DataFrame) -> DataFrame:
    """Rows per raw status value (null as its own row), its trimmed lower-case form, and
    whether a strict ``completed`` test counts it."""
    return billing.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
        "status",
        "rows",
        F.lower(F.trim("status")).alias("normalized"),
        F.coalesce(F.col("status") == COMPLETED, F.lit(False)).alias("counted_as_completed"),
    )


def completed_sales(billing: DataFrame) -> DataFrame:
    """Cleaned billing rows that are completed sales with a date and a numeric amount."""
    b = clean_billing(billing)
    return b.filter(
        (F.col("status") == COMPLETED) & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    )


def store_monthly_revenue(billing: DataFrame) -> DataFrame:
    """Per store and calendar month: completed revenue, transactions, distinct customers and
    the mean amount."""
    sales = completed_sales(billing)
    return sales.groupBy("store_id", month_start("transaction_date").alias("month")).agg(
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    ).withColumn("avg_amount", F.try_divide(F.col("revenue"), F.col("transactions")))


def late_transactions(billing: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per sale day: rows, rows arriving more than ``late_after_days`` calendar days after the
    sale (UTC date of ``received_at``), their share in percent and the largest lag."""
    dated = billing.select(
        parse_iso_date("transaction_date").alias("transaction_date"), utc_date("received_at").alias("_rd")
    ).filter(F.col("transaction_date").isNotNull())
    lag = F.datediff("_rd", "transaction_date")
    return dated.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    ).select("transaction_date", "rows", "late_rows", percent_of("late_rows", "rows").alias("late_pct"), "max_lag_days")


def customer_billing_summary(crm: DataFrame, billing: DataFrame) -> DataFrame:
    """Per distinct CRM customer: completed transactions with a numeric amount, their total,
    and the first and last sale dates (0 and nulls for a customer without any)."""
    customers = crm.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    b = clean_billing(billing).filter((F.col("status") == COMPLETED) & F.col("amount").isNotNull())
    per_customer = b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
        "total_amount",
        "first_date",
        "last_date",
    )


def duplicate_transaction_keys(billing: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: row count, distinct versions of the row over all
    delivered columns (nulls equal), first and last arrival.

    Few ids repeat. They are found from the id column alone, and only their rows are compared.
    """
    repeated = billing.groupBy(F.col("transaction_id").alias("_id")).count().filter(F.col("count") > 1)
    rows = billing.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi")
    versions = rows.groupBy(*BILLING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("_n").alias("count"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


CONFLICT_COLUMNS = ["customer_id", "amount", "transaction_date", "status", "store_id"]


def transaction_conflicts(billing: DataFrame) -> DataFrame:
    """Per transaction id and column with two or more distinct delivered values: how many,
    and the values of the first and the last arrival, as text."""
    return version_conflicts(billing, "transaction_id", CONFLICT_COLUMNS, "received_at")


BILLING_RULES = [
    "transaction_id_not_null",
    "customer_id_not_null",
    "amount_numeric",
    "transaction_date_valid",
    "status_known",
    "amount_sign",
    "received_after_sale",
    "customer_known",
    "transaction_id_unique",
]


def validate_billing(billing: DataFrame, crm: DataFrame) -> DataFrame:
    """One audit row per integrity rule over every billing row: ``rule, rows_checked,
    rows_failed, passed``; a rule whose result is null fails.

    Row-level rules are one aggregation pass. The two rules that need other rows are
    counted on keys: ``customer_known`` from per-customer billing counts joined to distinct
    CRM ids, ``transaction_id_unique`` from per-transaction counts.
    """
    amount = parse_double("amount")
    d = parse_iso_date("transaction_date")
    row_rules = {
        "transaction_id_not_null": F.col("transaction_id").isNotNull(),
        "customer_id_not_null": F.col("customer_id").isNotNull(),
        "amount_numeric": amount.isNotNull(),
        "transaction_date_valid": d.isNotNull(),
        "status_known": F.col("status").isin(KNOWN_STATUSES),
        "amount_sign": (F.col("status") == "refunded") | (amount > 0),
        "received_after_sale": utc_date("received_at") >= d,
    }
    # Row-level failures are counted inside the per-customer aggregation, so billing is read
    # once for them and for customer_known, and once more per transaction id.
    per_customer = billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in row_rules.items()],
    )
    crm_ids = crm.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().withColumn("_k", F.lit(True))
    row_counts = per_customer.join(crm_ids, "customer_id", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_rules],
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("customer_known"),
    )
    per_txn = billing.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_txn.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))).scalar()
    one = row_counts.withColumn("transaction_id_unique", repeated)
    structs = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col("_rows").alias("rows_checked"),
            F.col(name).cast("long").alias("rows_failed"),
        )
        for name in BILLING_RULES
    ]
    return one.select(F.inline(F.array(*structs))).withColumn("passed", F.col("rows_failed") == 0)


def billing_daily_moments(billing: DataFrame) -> DataFrame:
    """Per sale day (``yyyy-MM-dd`` dates only): all rows, and the count, mean and squared
    deviations of the numeric amounts; one scan serves both drift checks."""
    b = billing.select(parse_iso_date("transaction_date").alias("d"), parse_double("amount").alias("amount"))
    return daily_moments(b, "d", "amount")


def billing_volume_drift(billing: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Daily billing row counts scored against the 30 days before each day."""
    return volume_drift_from_daily(daily if daily is not None else billing_daily_moments(billing))


def billing_distribution_drift(billing: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Shifts of the mean or spread of billing amounts between 90-day periods."""
    return distribution_drift_from_daily(daily if daily is not None else billing_daily_moments(billing))


def store_day_anomalies(billing: DataFrame, window: int = 30, z_threshold: float = 3.0) -> DataFrame:
    """Per store and sale day, completed revenue scored against the same store's previous
    ``window`` calendar days: ``store_id, date, revenue, window_mean, window_std, z,
    is_anomaly``. Days inside a store's active span without completed sales count as 0.

    Billing is reduced to one row per store and day first (combined map-side), so a store
    with a large share of the rows is one short series of days in the window step.
    """
    done = clean_billing(billing).filter((F.col("status") == COMPLETED) & F.col("transaction_date").isNotNull())
    daily = done.groupBy("store_id", F.col("transaction_date").alias("date")).agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("revenue")
    )
    # The calendar reads the store-days twice (bounds, then values): store them once, so
    # billing is scanned once.
    filled = fill_calendar(cut_lineage(daily), ["revenue"], ["store_id"])
    return rolling_zscore(filled, "revenue", ["store_id"], window=window, z_threshold=z_threshold, flag="is_anomaly")


def late_revenue_impact(billing: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Per store and sale day, completed revenue split by arrival: rows received before the
    start of the ``lateness_days + 1``-th UTC day after the sale are on time (the rows the
    streaming revenue accepts), the rest arrive too late for it.

    ``store_id, transaction_date, rows, late_rows, total_revenue, on_time_revenue,
    late_revenue, late_revenue_pct`` (percent of total revenue, null when it is 0).
    """
    counted = billing.filter(F.col("status") == COMPLETED).select(
        "store_id",
        parse_iso_date("transaction_date").alias("transaction_date"),
        parse_double("amount").alias("amount"),
        "received_at",
    ).filter(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    on_time = F.coalesce(
        F.unix_micros("received_at") < utc_day_start_micros("transaction_date", lateness_days + 1), F.lit(False)
    )
    split = counted.withColumns(
        {"_late": ~on_time, "_on_time_amount": F.when(on_time, F.col("amount")), "_late_amount": F.when(~on_time, F.col("amount"))}
    )
    totals = split.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_late").alias("late_rows"),
        money_sum("amount").alias("total_revenue"),
        F.coalesce(money_sum("_on_time_amount"), F.lit(0.0)).alias("on_time_revenue"),
        F.coalesce(money_sum("_late_amount"), F.lit(0.0)).alias("late_revenue"),
    )
    return totals.withColumn("late_revenue_pct", percent_of("late_revenue", "total_revenue"))


def approx_daily_distinct_customers(billing: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct completed customers per store and day (HyperLogLog++)."""
    b = clean_billing(billing).filter((F.col("status") == COMPLETED) & F.col("transaction_date").isNotNull())
    b = b.withColumnRenamed("transaction_date", "date")
    return approx_distinct_by(b, ["store_id", "date"], "customer_id", rsd, "approx_customers")


def approx_amount_quantiles(billing: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per store."""
    b = billing.select("store_id", parse_double("amount").alias("amount"))
    return approx_quantiles_by(b, ["store_id"], "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_heavy_customers(billing: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all billing rows, with their row counts."""
    return heavy_hitters(billing.select("customer_id"), "customer_id", min_share)


# Weights of the trust score components; they sum to 1.
TRUST_WEIGHTS = {"completeness": 0.30, "uniqueness": 0.20, "consistency": 0.35, "stability": 0.15}


def _mean_of(*parts) -> F.Column:
    """Mean of the non-null parts; null when all are null."""
    total = F.lit(0.0)
    n = F.lit(0)
    for p in parts:
        total = total + F.coalesce(p, F.lit(0.0))
        n = n + F.when(p.isNotNull(), 1).otherwise(0)
    return F.when(n > 0, total / n)


def trust_score(crm_raw: DataFrame, billing_raw: DataFrame, analytics_raw: DataFrame) -> DataFrame:
    """Completeness, uniqueness, consistency and stability (each 0 to 1) and their weighted
    score from 0 to 100, weights rescaled over the components that can be computed."""
    crm = clean_crm(crm_raw)
    billing = clean_billing(billing_raw)
    cmp = comparison_summary(crm, billing)
    rec = mismatch_summary(daily_kpi_reconciliation(billing, clean_analytics(analytics_raw)))
    daily = billing_daily_moments(billing_raw)
    drift_share = F.try_divide(F.count_if("is_drift").cast("double"), F.count(F.lit(1)).cast("double"))
    # Each one-row figure joins the comparison row as a scalar subquery.
    one = cmp.withColumns(
        {
            "days_with_mismatch": rec.select("days_with_mismatch").scalar(),
            "days_compared": rec.select("days_compared").scalar(),
            "_vol_share": billing_volume_drift(billing_raw, daily).agg(drift_share).scalar(),
            "_dist_share": billing_distribution_drift(billing_raw, daily).agg(drift_share).scalar(),
        }
    )
    crm_rows = F.col("crm_row_count").cast("double")
    bill_rows = F.col("billing_row_count").cast("double")
    comps = {
        "completeness": 1
        - F.try_divide(
            (F.col("crm_missing_email") + F.col("crm_missing_city") + F.col("billing_missing_amount")).cast("double"),
            2 * crm_rows + bill_rows,
        ),
        "uniqueness": 1
        - F.try_divide(
            (F.col("crm_duplicate_customer_ids") + F.col("billing_duplicate_transaction_ids")).cast("double"),
            crm_rows + bill_rows,
        ),
        "consistency": 1
        - _mean_of(
            F.try_divide(F.col("billing_orphan_records").cast("double"), bill_rows),
            F.try_divide(F.col("days_with_mismatch").cast("double"), F.col("days_compared").cast("double")),
        ),
        "stability": 1 - _mean_of(F.col("_vol_share"), F.col("_dist_share")),
    }
    scored = one.select(*[c.alias(n) for n, c in comps.items()])
    return scored.withColumn("score", _weighted_score({n: F.col(n) for n in TRUST_WEIGHTS}))


def _weighted_score(comps: dict[str, F.Column]) -> F.Column:
    """``100 × Σ weight·component / Σ weight`` over the components that are not null."""
    weighted = F.lit(0.0)
    weights = F.lit(0.0)
    for n, w in TRUST_WEIGHTS.items():
        weighted = weighted + F.coalesce(comps[n] * w, F.lit(0.0))
        weights = weights + F.when(comps[n].isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
    return F.when(weights > 0, 100 * weighted / weights)


def store_trust_scores(crm_raw: DataFrame, billing_raw: DataFrame, analytics_raw: DataFrame) -> DataFrame:
    """The trust score per store, from the billing side of each component:

    - completeness: share of the store's rows with a numeric amount;
    - uniqueness: 1 − surplus copies of repeated transaction ids among the store's rows, as
      a share of its rows;
    - consistency: 1 − the mean of the share of its rows whose customer is null or unknown
      to the CRM and the share of its reconciled store-days that mismatch;
    - stability: 1 − the share of its scored days flagged by :func:`store_day_anomalies`.

    ``store_id, rows, completeness, uniqueness, consistency, stability, score``; one row per
    store with billing rows, weights rescaled over the components that can be computed.

    Every part is an aggregate per store (or per store and customer, transaction id or day,
    combined map-side), so a store holding most of the rows leaves each task as a few rows;
    the parts meet in joins on the store id.
    """
    billing = clean_billing(billing_raw)
    known = crm_raw.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )
    per_customer = billing.groupBy("store_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("amount").isNull()).alias("_missing")
    )
    per_store = (
        per_customer.join(known, "customer_id", "left")
        .groupBy("store_id")
        .agg(
            F.sum("_n").alias("rows"),
            F.sum("_missing").alias("_missing"),
            F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).alias("_orphans"),
        )
    )
    surplus = (
        billing.groupBy("store_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .filter(F.col("_c") > 1)
        .groupBy("store_id")
        .agg(F.sum(F.col("_c") - 1).alias("_surplus"))
    )
    reconciled = daily_kpi_reconciliation(billing, clean_analytics(analytics_raw)).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_days"), F.count_if("mismatch_flag").alias("_mismatch_days")
    )
    anomalies = store_day_anomalies(billing_raw).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_scored"), F.count_if("is_anomaly").alias("_anomalies")
    )
    joined = (
        per_store.join(surplus, "store_id", "left")
        .join(reconciled, "store_id", "left")
        .join(anomalies, "store_id", "left")
    )
    rows = F.col("rows").cast("double")
    comps = {
        "completeness": 1 - F.col("_missing") / rows,
        "uniqueness": 1 - F.coalesce(F.col("_surplus"), F.lit(0)) / rows,
        "consistency": 1
        - _mean_of(F.col("_orphans") / rows, F.try_divide(F.col("_mismatch_days").cast("double"), F.col("_days").cast("double"))),
        "stability": 1 - F.try_divide(F.col("_anomalies").cast("double"), F.col("_scored").cast("double")),
    }
    scored = joined.select("store_id", F.col("rows").cast("long").alias("rows"), *[c.alias(n) for n, c in comps.items()])
    return scored.withColumn("score", _weighted_score({n: F.col(n) for n in TRUST_WEIGHTS}))


def reconciliation_gap_causes(
    crm_raw: DataFrame, billing_raw: DataFrame, analytics_raw: DataFrame, lateness_days: int = 3
) -> DataFrame:
    """For each mismatched store-day with revenue on both sides, how much of the gap between
    billing and the reported revenue three billing effects explain. Each completed, dated
    row with a numeric amount counts towards at most one cause, in this order:

    1. ``late_revenue``: received after the ``lateness_days`` cut-off of
       :func:`late_revenue_impact`;
    2. ``redelivered_revenue``: an on-time copy of a transaction id after its first on-time
       arrival (earliest ``received_at``, then smallest amount, then customer, nulls first);
    3. ``unknown_customer_revenue``: a first arrival whose customer is null or not in the CRM.

    ``store_id, date, reported_revenue, billing_revenue, revenue_gap`` (billing − reported),
    the three causes, and ``unexplained_revenue`` (gap − causes). First arrivals come from a
    ``min_by`` aggregate per transaction, not a window, so a repeated id is combined map-side.
    """
    billing = clean_billing(billing_raw)
    reconciled = daily_kpi_reconciliation(billing, clean_analytics(analytics_raw)).filter(
        F.col("mismatch_flag") & F.col("total_revenue").isNotNull() & F.col("billing_total_revenue").isNotNull()
    )
    dec = "decimal(38,6)"
    counted = billing.filter(
        (F.col("status") == COMPLETED) & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    ).withColumn("_amount", F.col("amount").cast(dec))
    on_time = F.coalesce(
        F.unix_micros("received_at") < utc_day_start_micros("transaction_date", lateness_days + 1), F.lit(False)
    )
    day = ["store_id", F.col("transaction_date").alias("date")]
    late = counted.filter(~on_time).groupBy(*day).agg(F.sum("_amount").alias("_late"))
    timely = counted.filter(on_time)
    arrival = F.struct("received_at", "_amount", F.col("customer_id").isNotNull(), "customer_id")
    per_txn = (
        timely.filter(F.col("transaction_id").isNotNull())
        .groupBy("store_id", "transaction_date", "transaction_id")
        .agg(
            F.sum("_amount").alias("_sum"),
            F.min_by(F.struct(F.col("_amount").alias("amount"), "customer_id"), arrival).alias("_first"),
        )
        .select("store_id", "transaction_date", "_sum", "_first")
    )
    # A row without a transaction id cannot be a copy: it is its own first arrival.
    single = timely.filter(F.col("transaction_id").isNull()).select(
        "store_id",
        "transaction_date",
        F.col("_amount").alias("_sum"),
        F.struct(F.col("_amount").alias("amount"), "customer_id").alias("_first"),
    )
    known = crm_raw.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )
    firsts = per_txn.unionByName(single).withColumn("_cid", F.col("_first.customer_id"))
    firsts = firsts.join(known.withColumnRenamed("customer_id", "_cid"), "_cid", "left")
    per_day = firsts.groupBy(*day).agg(
        F.sum(F.col("_sum") - F.col("_first.amount")).alias("_redelivered"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_first.amount"))).alias("_unknown"),
    )
    zero = F.lit(0.0)
    out = reconciled.join(late, ["store_id", "date"], "left").join(per_day, ["store_id", "date"], "left").select(
        "store_id",
        "date",
        F.col("total_revenue").alias("reported_revenue"),
        F.col("billing_total_revenue").alias("billing_revenue"),
        (F.col("billing_total_revenue") - F.col("total_revenue")).alias("revenue_gap"),
        F.coalesce(F.col("_late").cast("double"), zero).alias("late_revenue"),
        F.coalesce(F.col("_redelivered").cast("double"), zero).alias("redelivered_revenue"),
        F.coalesce(F.col("_unknown").cast("double"), zero).alias("unknown_customer_revenue"),
    )
    explained = F.col("late_revenue") + F.col("redelivered_revenue") + F.col("unknown_customer_revenue")
    return out.withColumn("unexplained_revenue", F.col("revenue_gap") - explained)


def unknown_customer_trend(crm: DataFrame, billing_raw: DataFrame) -> DataFrame:
    """Per calendar month of sale: billing rows and the rows whose customer is null or unknown
    to the CRM, completed revenue and the part of it from such customers, with both shares in
    percent. A rising share means the CRM falls behind the customers billing sees.

    ``month, rows, unknown_rows, unknown_row_pct, revenue, unknown_revenue,
    unknown_revenue_pct``. Billing is reduced to one row per month and customer (combined
    map-side) before it meets the distinct CRM ids.
    """
    billing = clean_billing(billing_raw).filter(F.col("transaction_date").isNotNull())
    done = (F.col("status") == COMPLETED) & F.col("amount").isNotNull()
    per_customer = billing.groupBy(month_start("transaction_date").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(done, F.col("amount").cast("decimal(38,6)"))).alias("_rev"),
    )
    known = crm.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().withColumn("_k", F.lit(True))
    unknown = F.col("_k").isNull()
    per_month = per_customer.join(known, "customer_id", "left").groupBy("month").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).alias("unknown_rows"),
        F.sum("_rev").cast("double").alias("revenue"),
        F.coalesce(F.sum(F.when(unknown, F.col("_rev"))).cast("double"), F.lit(0.0)).alias("unknown_revenue"),
    )
    return per_month.select(
        "month",
        F.col("rows").cast("long").alias("rows"),
        F.col("unknown_rows").cast("long").alias("unknown_rows"),
        percent_of("unknown_rows", "rows").alias("unknown_row_pct"),
        "revenue",
        "unknown_revenue",
        percent_of("unknown_revenue", "revenue").alias("unknown_revenue_pct"),
    )


def arrival_profile(billing: DataFrame) -> DataFrame:
    """Per store and UTC hour of arrival, billing rows with a readable sale date split by
    lag (calendar days from the sale to the UTC arrival date): ``early`` (arrived before the
    sale day), ``same_day``, ``one_day``, ``two_days``, ``three_days``, ``later`` (four or
    more), and the largest lag. It shows when rows arrive and how many a lateness cut-off
    would drop, for sizing micro-batch intervals and the cut-off of the streaming revenue.

    Exact counts in one aggregation, combined map-side, so a busy store and hour is a few
    rows per task.
    """
    day_micros = 86_400_000_000
    dated = billing.select(
        "store_id",
        F.floor(F.pmod(F.unix_micros("received_at"), F.lit(day_micros)) / F.lit(3_600_000_000)).cast("int").alias(
            "arrival_hour"
        ),
        F.datediff(utc_date("received_at"), parse_iso_date("transaction_date")).alias("_lag"),
    ).filter(F.col("_lag").isNotNull())
    lag = F.col("_lag")
    return dated.groupBy("store_id", "arrival_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag < 0).alias("early"),
        F.count_if(lag == 0).alias("same_day"),
        F.count_if(lag == 1).alias("one_day"),
        F.count_if(lag == 2).alias("two_days"),
        F.count_if(lag == 3).alias("three_days"),
        F.count_if(lag >= 4).alias("later"),
        F.max(lag).alias("max_lag_days"),
    )


# ---------------------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------------------


def billing_status_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_status_audit(read_feed(spark, data_dir, "billing"))


def store_monthly_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_monthly_revenue(read_feed(spark, data_dir, "billing"))


def late_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_transactions(read_feed(spark, data_dir, "billing"))


def customer_billing_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_billing_summary(read_feed(spark, data_dir, "crm"), read_feed(spark, data_dir, "billing"))


def duplicate_transaction_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_transaction_keys(read_feed(spark, data_dir, "billing"))


def transaction_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_conflicts(read_feed(spark, data_dir, "billing"))


def validate_billing_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Billing integrity audit, stored as an audit table and returned from storage."""
    store = LayerStore(root or job_root(spark, "validate_billing", data_dir))
    audit = validate_billing(read_feed(spark, data_dir, "billing"), read_feed(spark, data_dir, "crm"))
    store.write(audit, "audit", "billing_rules")
    return store.read(spark, "audit", "billing_rules")


def volume_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_volume_drift(read_feed(spark, data_dir, "billing"))


def distribution_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_distribution_drift(read_feed(spark, data_dir, "billing"))


def store_day_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_day_anomalies(read_feed(spark, data_dir, "billing"))


def late_revenue_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_revenue_impact(read_feed(spark, data_dir, "billing"))


def approx_daily_distinct_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_distinct_customers(read_feed(spark, data_dir, "billing"))


def approx_amount_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles(read_feed(spark, data_dir, "billing"))


def approx_heavy_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_customers(read_feed(spark, data_dir, "billing"))


def store_trust_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_trust_scores(
        read_feed(spark, data_dir, "crm"), read_feed(spark, data_dir, "billing"), read_feed(spark, data_dir, "analytics")
    )


def reconciliation_gap_causes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation_gap_causes(
        read_feed(spark, data_dir, "crm"), read_feed(spark, data_dir, "billing"), read_feed(spark, data_dir, "analytics")
    )


def unknown_customer_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_customer_trend(read_feed(spark, data_dir, "crm"), read_feed(spark, data_dir, "billing"))


def arrival_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_profile(read_feed(spark, data_dir, "billing"))


def trust_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trust_score(
        read_feed(spark, data_dir, "crm"), read_feed(spark, data_dir, "billing"), read_feed(spark, data_dir, "analytics")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# ---------------------------------------------------------------------------------------

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_DATE = f"CASE WHEN regexp_full_match(transaction_date, {_ISO}) THEN TRY_CAST(transaction_date AS DATE) END"

BILLING_STATUS_AUDIT_SQL = """
SELECT status, COUNT(*) AS rows, lower(trim(status)) AS normalized,
       COALESCE(status = 'completed', false) AS counted_as_completed
FROM billing_txns GROUP BY status
"""

STORE_MONTHLY_REVENUE_SQL = f"""
WITH s AS (SELECT store_id, customer_id, TRY_CAST(amount AS DOUBLE) AS amount, {_DATE} AS d
           FROM billing_txns WHERE status = 'completed')
SELECT store_id, date_trunc('month', d)::DATE AS month,
       SUM(amount::DECIMAL(38, 6))::DOUBLE AS revenue, COUNT(*) AS transactions,
       COUNT(DISTINCT customer_id) AS customers,
       SUM(amount::DECIMAL(38, 6))::DOUBLE / COUNT(*) AS avg_amount
FROM s WHERE d IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
"""

LATE_TRANSACTIONS_SQL = f"""
WITH s AS (SELECT {_DATE} AS d, CAST(timezone('UTC', received_at) AS DATE) AS rd FROM billing_txns)
SELECT d AS transaction_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_diff('day', d, rd) > 1) AS late_rows,
       round(100.0 * COUNT(*) FILTER (WHERE date_diff('day', d, rd) > 1) / COUNT(*), 2) AS late_pct,
       MAX(date_diff('day', d, rd))::INTEGER AS max_lag_days
FROM s WHERE d IS NOT NULL GROUP BY d
"""

CUSTOMER_BILLING_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM crm_accounts WHERE customer_id IS NOT NULL),
b AS (SELECT customer_id, TRY_CAST(amount AS DOUBLE) AS amount, {_DATE} AS d
      FROM billing_txns WHERE status = 'completed' AND TRY_CAST(amount AS DOUBLE) IS NOT NULL),
g AS (SELECT customer_id, COUNT(*) AS n, SUM(amount::DECIMAL(38, 6))::DOUBLE AS total, MIN(d) AS f, MAX(d) AS l
      FROM b GROUP BY customer_id)
SELECT c.customer_id, COALESCE(g.n, 0) AS transactions, g.total AS total_amount, g.f AS first_date, g.l AS last_date
FROM c LEFT JOIN g ON c.customer_id = g.customer_id
"""

DUPLICATE_TRANSACTION_KEYS_SQL = """
WITH v AS (SELECT transaction_id, customer_id, amount, transaction_date, status, store_id, received_at,
                  COUNT(*) AS n
           FROM billing_txns GROUP BY ALL)
SELECT transaction_id, SUM(n)::BIGINT AS count, COUNT(*) AS distinct_versions,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM v GROUP BY transaction_id HAVING SUM(n) > 1
"""

TRANSACTION_CONFLICTS_SQL = """
WITH l AS (
  SELECT transaction_id, received_at, col AS "column", val AS value FROM (
    SELECT transaction_id, received_at,
           UNNEST(['customer_id', 'amount', 'transaction_date', 'status', 'store_id']) AS col,
           UNNEST([customer_id::VARCHAR, amount, transaction_date, status, store_id::VARCHAR]) AS val
    FROM billing_txns)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, "column"
              ORDER BY received_at ASC, value DESC NULLS LAST) AS rf,
            row_number() OVER (PARTITION BY transaction_id, "column"
              ORDER BY received_at DESC, value DESC NULLS LAST) AS rl
  FROM l)
SELECT transaction_id, "column",
       COUNT(DISTINCT COALESCE(value, chr(0) || 'null')) AS n_values,
       MAX(value) FILTER (WHERE rf = 1) AS first_value,
       MAX(value) FILTER (WHERE rl = 1) AS last_value
FROM r GROUP BY transaction_id, "column"
HAVING COUNT(DISTINCT COALESCE(value, chr(0) || 'null')) > 1
"""

VALIDATE_BILLING_SQL = f"""
WITH b AS (
  SELECT *, TRY_CAST(amount AS DOUBLE) AS a, {_DATE} AS d,
         COUNT(*) OVER (PARTITION BY transaction_id) AS tn,
         EXISTS (SELECT 1 FROM crm_accounts c WHERE c.customer_id = billing_txns.customer_id) AS known
  FROM billing_txns),
f AS (
  SELECT COUNT(*) AS rows_checked,
    COUNT(*) FILTER (WHERE NOT COALESCE(transaction_id IS NOT NULL, false)) AS transaction_id_not_null,
    COUNT(*) FILTER (WHERE NOT COALESCE(customer_id IS NOT NULL, false)) AS customer_id_not_null,
    COUNT(*) FILTER (WHERE NOT COALESCE(a IS NOT NULL, false)) AS amount_numeric,
    COUNT(*) FILTER (WHERE NOT COALESCE(d IS NOT NULL, false)) AS transaction_date_valid,
    COUNT(*) FILTER (WHERE NOT COALESCE(status IN ('completed', 'pending', 'failed', 'refunded'), false)) AS status_known,
    COUNT(*) FILTER (WHERE NOT COALESCE(status = 'refunded' OR a > 0, false)) AS amount_sign,
    COUNT(*) FILTER (WHERE NOT COALESCE(CAST(timezone('UTC', received_at) AS DATE) >= d, false)) AS received_after_sale,
    COUNT(*) FILTER (WHERE NOT COALESCE(known, false)) AS customer_known,
    COUNT(*) FILTER (WHERE NOT COALESCE(tn = 1, false)) AS transaction_id_unique
  FROM b)
SELECT rule, rows_checked, rows_failed, rows_failed = 0 AS passed FROM (
  UNPIVOT f ON transaction_id_not_null, customer_id_not_null, amount_numeric, transaction_date_valid,
     status_known, amount_sign, received_after_sale, customer_known, transaction_id_unique
  INTO NAME rule VALUE rows_failed)
"""

VOLUME_DRIFT_SQL = f"""
WITH d AS (SELECT {_DATE} AS d FROM billing_txns),
c AS (SELECT d, COUNT(*) AS n FROM d WHERE d IS NOT NULL GROUP BY d),
cal AS (SELECT unnest(generate_series((SELECT MIN(d) FROM c), (SELECT MAX(d) FROM c), INTERVAL 1 DAY))::DATE AS date),
k AS (SELECT cal.date, COALESCE(c.n, 0) AS row_count FROM cal LEFT JOIN c ON cal.date = c.d),
w AS (SELECT date, row_count,
        AVG(row_count) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS window_mean,
        STDDEV_SAMP(row_count) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS window_std,
        COUNT(*) OVER (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS n
      FROM k)
SELECT date, row_count, window_mean, window_std,
       CASE WHEN window_std <> 0 THEN (row_count - window_mean) / window_std END AS z,
       CASE WHEN window_std = 0 THEN row_count <> window_mean
            ELSE abs((row_count - window_mean) / window_std) > 3 END AS is_drift
FROM w WHERE n = 30
"""

DISTRIBUTION_DRIFT_SQL = f"""
WITH r AS (SELECT {_DATE} AS d, TRY_CAST(amount AS DOUBLE) AS v FROM billing_txns),
r2 AS (SELECT * FROM r WHERE d IS NOT NULL AND v IS NOT NULL),
b AS (SELECT MAX(d) AS last, MIN(d) AS first FROM r2),
p AS (SELECT floor(date_diff('day', r2.d, b.last) / 90)::INTEGER AS period, v, b.last, b.first FROM r2, b),
s AS (SELECT period, any_value(last) AS last, any_value(first) AS first, COUNT(*) AS row_count,
             AVG(v) AS mean_amount, STDDEV_SAMP(v) AS std_amount FROM p GROUP BY period),
k AS (SELECT * FROM s WHERE period < floor(date_diff('day', first, last) / 90)
        OR date_diff('day', first, last - period * 90) + 1 >= 90),
j AS (SELECT n.*, o.mean_amount AS om, o.std_amount AS os FROM k n JOIN k o ON o.period = n.period + 1)
SELECT period, (last - (period * 90 + 89))::DATE AS period_start, (last - period * 90)::DATE AS period_end,
       row_count, mean_amount, std_amount,
       CASE WHEN om <> 0 THEN 100 * abs(mean_amount - om) / abs(om) END AS mean_shift_pct,
       CASE WHEN os <> 0 THEN 100 * abs(std_amount - os) / abs(os) END AS std_shift_pct,
       COALESCE(CASE WHEN om <> 0 THEN 100 * abs(mean_amount - om) / abs(om) END > 15, false)
         OR COALESCE(CASE WHEN os <> 0 THEN 100 * abs(std_amount - os) / abs(os) END > 25, false) AS is_drift
FROM j
"""


def table_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and per-column type and non-null count of the delivered billing table."""
    return table_profile(read_feed(spark, data_dir, "billing"))


TABLE_PROFILE_SQL = """
WITH n AS (SELECT COUNT(*) AS total_rows, COUNT(transaction_id) AS c1, COUNT(customer_id) AS c2, COUNT(amount) AS c3,
                  COUNT(transaction_date) AS c4, COUNT(status) AS c5, COUNT(store_id) AS c6, COUNT(received_at) AS c7
           FROM billing_txns)
SELECT * FROM (VALUES (1, 'transaction_id', 'bigint'), (2, 'customer_id', 'bigint'), (3, 'amount', 'string'),
                      (4, 'transaction_date', 'string'), (5, 'status', 'string'), (6, 'store_id', 'bigint'),
                      (7, 'received_at', 'timestamp')) AS t(position, column_name, data_type),
LATERAL (SELECT [c1, c2, c3, c4, c5, c6, c7][position] AS non_null, total_rows FROM n)
"""

STORE_DAY_ANOMALIES_SQL = f"""
WITH s AS (SELECT store_id, {_DATE} AS d, TRY_CAST(amount AS DOUBLE) AS amount
           FROM billing_txns WHERE status = 'completed'),
daily AS (SELECT store_id, d, COALESCE(SUM(amount::DECIMAL(38, 6))::DOUBLE, 0.0) AS revenue
          FROM s WHERE d IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT store_id, MIN(d) AS lo, MAX(d) AS hi FROM daily GROUP BY 1),
cal AS (SELECT store_id, UNNEST(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM bounds),
filled AS (SELECT cal.store_id, cal.d, COALESCE(daily.revenue, 0.0) AS revenue
           FROM cal LEFT JOIN daily ON cal.store_id = daily.store_id AND cal.d = daily.d),
scored AS (SELECT store_id, d, revenue, AVG(revenue) OVER w AS m, STDDEV_SAMP(revenue) OVER w AS sd,
                  COUNT(*) OVER w AS n
           FROM filled WINDOW w AS (PARTITION BY store_id ORDER BY d ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT store_id, d AS date, revenue, m AS window_mean, sd AS window_std,
       CASE WHEN sd <> 0 THEN (revenue - m) / sd END AS z,
       CASE WHEN sd = 0 THEN revenue <> m ELSE abs((revenue - m) / sd) > 3 END AS is_anomaly
FROM scored WHERE n = 30
"""

LATE_REVENUE_IMPACT_SQL = f"""
WITH s AS (SELECT store_id, {_DATE} AS d, TRY_CAST(amount AS DOUBLE) AS a, received_at
           FROM billing_txns WHERE status = 'completed'),
c AS (SELECT *, COALESCE(received_at < (d + 4)::TIMESTAMPTZ, false) AS on_time
      FROM s WHERE d IS NOT NULL AND a IS NOT NULL),
g AS (SELECT store_id, d, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT on_time) AS late_rows,
             SUM(a::DECIMAL(38, 6))::DOUBLE AS total_revenue,
             COALESCE(SUM(a::DECIMAL(38, 6)) FILTER (WHERE on_time)::DOUBLE, 0.0) AS on_time_revenue,
             COALESCE(SUM(a::DECIMAL(38, 6)) FILTER (WHERE NOT on_time)::DOUBLE, 0.0) AS late_revenue
      FROM c GROUP BY 1, 2)
SELECT store_id, d AS transaction_date, rows, late_rows, total_revenue, on_time_revenue, late_revenue,
       CASE WHEN total_revenue <> 0 THEN round(late_revenue / total_revenue * 100, 2) END AS late_revenue_pct
FROM g
"""

STORE_TRUST_SCORES_SQL = f"""
WITH b AS ({CLEAN_BILLING_SQL}),
per_store AS (
  SELECT store_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE amount IS NULL) AS miss,
         COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crm_accounts c WHERE c.customer_id = b.customer_id)) AS orphans
  FROM b GROUP BY 1),
dup AS (SELECT store_id, SUM(c - 1) AS x FROM (SELECT store_id, transaction_id, COUNT(*) AS c FROM b GROUP BY ALL)
        WHERE c > 1 GROUP BY 1),
rec AS (SELECT store_id, COUNT(*) AS days, COUNT(*) FILTER (WHERE mismatch_flag) AS bad
        FROM ({DAILY_KPI_RECONCILIATION_SQL}) GROUP BY 1),
anom AS (SELECT store_id, COUNT(*) AS days, COUNT(*) FILTER (WHERE is_anomaly) AS bad
         FROM ({STORE_DAY_ANOMALIES_SQL}) GROUP BY 1),
comp AS (
  SELECT p.store_id, p.n AS rows, 1 - p.miss / p.n AS completeness, 1 - COALESCE(d.x, 0) / p.n AS uniqueness,
         p.orphans / p.n AS os, r.bad / r.days AS ms, 1 - a.bad / a.days AS stability
  FROM per_store p LEFT JOIN dup d USING (store_id) LEFT JOIN rec r USING (store_id) LEFT JOIN anom a USING (store_id)),
full_comp AS (
  SELECT store_id, rows, completeness, uniqueness,
         1 - (os + COALESCE(ms, 0)) / (1 + CASE WHEN ms IS NULL THEN 0 ELSE 1 END) AS consistency, stability
  FROM comp)
SELECT store_id, rows, completeness, uniqueness, consistency, stability,
       100 * (completeness * 0.30 + uniqueness * 0.20 + consistency * 0.35 + COALESCE(stability * 0.15, 0))
         / (0.30 + 0.20 + 0.35 + CASE WHEN stability IS NULL THEN 0 ELSE 0.15 END) AS score
FROM full_comp
"""

RECONCILIATION_GAP_CAUSES_SQL = f"""
WITH b AS ({CLEAN_BILLING_SQL}),
r AS (SELECT * FROM ({DAILY_KPI_RECONCILIATION_SQL})
      WHERE mismatch_flag AND total_revenue IS NOT NULL AND billing_total_revenue IS NOT NULL),
c AS (SELECT *, COALESCE(received_at < (transaction_date + 4)::TIMESTAMPTZ, false) AS on_time
      FROM b WHERE status = 'completed' AND transaction_date IS NOT NULL AND amount IS NOT NULL),
late AS (SELECT store_id, transaction_date AS date, SUM(amount::DECIMAL(38, 6))::DOUBLE AS late_revenue
         FROM c WHERE NOT on_time GROUP BY 1, 2),
ranked AS (
  SELECT *, CASE WHEN transaction_id IS NULL THEN 1 ELSE row_number() OVER (
              PARTITION BY store_id, transaction_date, transaction_id
              ORDER BY received_at, amount::DECIMAL(38, 6), customer_id NULLS FIRST) END AS rn
  FROM c WHERE on_time),
per_day AS (
  SELECT store_id, transaction_date AS date,
         SUM(amount::DECIMAL(38, 6)) FILTER (WHERE rn > 1)::DOUBLE AS redelivered,
         SUM(amount::DECIMAL(38, 6)) FILTER (
           WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM crm_accounts k WHERE k.customer_id = ranked.customer_id))::DOUBLE
           AS unknown
  FROM ranked GROUP BY 1, 2),
o AS (
  SELECT r.store_id, r.date, r.total_revenue AS reported_revenue, r.billing_total_revenue AS billing_revenue,
         r.billing_total_revenue - r.total_revenue AS revenue_gap,
         COALESCE(l.late_revenue, 0.0) AS late_revenue, COALESCE(p.redelivered, 0.0) AS redelivered_revenue,
         COALESCE(p.unknown, 0.0) AS unknown_customer_revenue
  FROM r LEFT JOIN late l ON l.store_id = r.store_id AND l.date = r.date
         LEFT JOIN per_day p ON p.store_id = r.store_id AND p.date = r.date)
SELECT *, revenue_gap - (late_revenue + redelivered_revenue + unknown_customer_revenue) AS unexplained_revenue FROM o
"""

UNKNOWN_CUSTOMER_TREND_SQL = f"""
WITH b AS ({CLEAN_BILLING_SQL}),
s AS (SELECT date_trunc('month', transaction_date)::DATE AS month, status, amount,
             EXISTS (SELECT 1 FROM crm_accounts c WHERE c.customer_id = b.customer_id) AS known
      FROM b WHERE transaction_date IS NOT NULL),
g AS (SELECT month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT known) AS unknown_rows,
             SUM(amount::DECIMAL(38, 6)) FILTER (WHERE status = 'completed')::DOUBLE AS revenue,
             COALESCE(SUM(amount::DECIMAL(38, 6)) FILTER (WHERE status = 'completed' AND NOT known)::DOUBLE, 0.0)
               AS unknown_revenue
      FROM s GROUP BY month)
SELECT month, rows, unknown_rows, round(unknown_rows::DOUBLE / rows * 100, 2) AS unknown_row_pct,
       revenue, unknown_revenue,
       CASE WHEN revenue <> 0 THEN round(unknown_revenue / revenue * 100, 2) END AS unknown_revenue_pct
FROM g
"""

ARRIVAL_PROFILE_SQL = f"""
WITH s AS (SELECT store_id, hour(received_at) AS arrival_hour,
                  date_diff('day', {_DATE}, CAST(timezone('UTC', received_at) AS DATE)) AS lag
           FROM billing_txns)
SELECT store_id, arrival_hour, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag < 0) AS early, COUNT(*) FILTER (WHERE lag = 0) AS same_day,
       COUNT(*) FILTER (WHERE lag = 1) AS one_day, COUNT(*) FILTER (WHERE lag = 2) AS two_days,
       COUNT(*) FILTER (WHERE lag = 3) AS three_days, COUNT(*) FILTER (WHERE lag >= 4) AS later,
       MAX(lag)::INTEGER AS max_lag_days
FROM s WHERE lag IS NOT NULL GROUP BY 1, 2
"""
