"""Volume analytics over credited transfers, notices, the ledger and the bank feed.

Groupings by retailer or rail meet the hub retailer (a tenth of all
transfers) and a few large rails; they are plain aggregates whose partial
sums combine on the map side, so hot keys cost nothing extra. Where a
computation is per-row within a group (running totals, sliding counts,
top-k, sampling), groups are cut into bounded blocks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import epoch_micros, month_start, seconds_between
from tallyline.operators.running import blocked_running_sum
from tallyline.operators.settlements import distinct_settlements

MONEY = "decimal(38,2)"


def retailer_daily_topups(credited: DataFrame) -> DataFrame:
    """Top-up count, value, largest amount and rails per (date, retailer)."""
    return credited.groupBy("business_date", "client_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.max("amount").alias("largest"),
        F.count_distinct("rail").alias("rails"),
    )


def top_retailers_monthly(credited: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` retailers with the highest credited value in each month.

    ``row_number() <= k`` is planned with a partial window group limit, so
    each task forwards at most ``k`` rows per month to the final ranking
    instead of every retailer.
    """
    all_clients = (
        credited.groupBy(month_start("business_date").alias("month"), "client_id")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transfers"))
    )
    # Both branches read the same (month, client) aggregate, so its shuffle is reused.
    totals = all_clients.groupBy("month").agg(F.sum("amount").alias("month_total"))
    per_client = all_clients.where(F.col("client_id").isNotNull())
    order = Window.partitionBy("month").orderBy(F.col("amount").desc(), F.col("client_id").asc())
    top = per_client.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, "month").select(
        "month",
        F.col("rank").cast("int").alias("rank"),
        "client_id",
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("transfers").cast("bigint").alias("transfers"),
        (F.col("amount").cast("double") / F.col("month_total").cast("double")).alias("share"),
    )


def hourly_rail_volume(credited: DataFrame) -> DataFrame:
    """Credited count and value per (date, hour of day, rail)."""
    return credited.groupBy(
        "business_date", F.hour("transfer_timestamp").alias("hour"), "rail"
    ).agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast(MONEY).alias("amount"))


def agent_daily_settlement(settlements: DataFrame) -> DataFrame:
    """Settled value per (value date, agent) with reloaded rows counted once."""
    return (
        distinct_settlements(settlements)
        .groupBy("value_date", "aggent_id")
        .agg(
            F.count(F.lit(1)).alias("settlements"),
            F.sum("amount").cast(MONEY).alias("amount"),
            F.count_distinct("rrn_num").alias("rrn_count"),
            F.count_if(F.col("loads") > 1).alias("reloaded"),
        )
        .select(
            "value_date", "aggent_id", "settlements", "amount",
            F.col("rrn_count").cast("bigint").alias("rrn_count"), "reloaded",
        )
    )


def monthly_source_rollup(
    credited: DataFrame, ledger: DataFrame, settlements: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Monthly top-up totals per source, with per-source and grand subtotals."""
    led = ledger.where(F.col("comments") == cfg.recharge).select(
        month_start(F.to_date("transfer_date")).alias("month"),
        F.lit("ledger").alias("source"),
        F.col("amount_transferred").alias("amount"),
    )
    gate = credited.select(
        month_start("business_date").alias("month"), F.lit("gateway").alias("source"), "amount"
    )
    bank = distinct_settlements(settlements).select(
        month_start("value_date").alias("month"), F.lit("bank").alias("source"), "amount"
    )
    return (
        led.unionByName(gate)
        .unionByName(bank)
        .rollup("source", "month")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("amount").cast(MONEY).alias("amount"))
        .select("month", "source", "records", "amount")
    )


def wallet_topup_running_total(ledger: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Month-to-date top-up total and credit number per wallet after each credit."""
    tops = ledger.where(F.col("comments") == cfg.recharge).select(
        "ledger_txn_id",
        "retailer_wallet_id",
        "transfer_date",
        "amount_transferred",
        month_start(F.to_date("transfer_date")).alias("month"),
    )
    running = blocked_running_sum(
        tops,
        group=["retailer_wallet_id", "month"],
        block=F.date_trunc("hour", "transfer_date"),
        order=["transfer_date", "ledger_txn_id"],
        value="amount_transferred",
        sum_name="month_to_date",
        position_name="credit_no",
    )
    return running.select(
        "ledger_txn_id", "retailer_wallet_id", "transfer_date", "amount_transferred",
        F.col("month_to_date").cast(MONEY).alias("month_to_date"), "credit_no",
    )


def nearest_rank(counts: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per group from value counts.

    ``counts`` holds one row per (group, value) with its count ``_c``. The
    value at position ceil(p x n / 100) of the sorted values is picked with
    integer arithmetic; the window accumulating counts sees one row per
    distinct value of a group, never the group's rows.
    """
    order = Window.partitionBy(*group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counts.withColumn("_cum", F.sum("_c").over(order)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group))
    )
    picks = []
    for name, p in percents.items():
        position = F.floor((F.col("_n") * p + 99) / 100)
        prev = F.col("_cum") - F.col("_c")
        hit = (prev < position) & (F.col("_cum") >= position)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*picks)


def notification_delay_profile(notices: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Arrival delay of notices per (date, rail) with exact nearest-rank percentiles.

    One scan: notices are counted per (date, rail, delay in seconds), and
    every figure, percentiles included, comes from those counts.
    """
    keys = ["business_date", "rail"]
    counts = (
        notices.where(F.col("transfer_type").isNotNull())
        .select(
            F.to_date("transfer_timestamp").alias("business_date"),
            F.col("transfer_type").alias("rail"),
            seconds_between("transfer_timestamp", "received_at").alias("delay"),
        )
        .groupBy(*keys, "delay")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = nearest_rank(counts, keys, "delay", {"p50": 50, "p95": 95}).alias("r")
    stats = counts.groupBy(*keys).agg(
        F.sum("_c").alias("notices"),
        F.max("delay").alias("max_delay"),
        F.coalesce(F.sum(F.when(F.col("delay") > late_after_seconds, F.col("_c"))), F.lit(0))
        .alias("late_notices"),
    )
    return stats.join(ranked, keys).select(
        *keys,
        F.col("notices").cast("bigint").alias("notices"),
        F.col("p50").cast("bigint").alias("p50"),
        F.col("p95").cast("bigint").alias("p95"),
        "max_delay",
        F.col("late_notices").cast("bigint").alias("late_notices"),
    )


def retailer_topup_velocity(credited: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Each retailer's busiest one-hour span of credited top-ups.

    Every transfer opens a window [t, t + 1 hour). Transfers are grouped by
    (retailer, hour bucket); each also joins the previous bucket's group,
    so a group holds every transfer a window starting in it can contain.
    A window's count and sum are the running figures at its end less those
    before its start, so each transfer is added up once, and the best window
    per retailer is one ordered ``max``.
    """
    width = window_seconds * 1_000_000
    base = credited.where(F.col("client_id").isNotNull()).select(
        "client_id",
        "transfer_timestamp",
        "amount",
        epoch_micros("transfer_timestamp").alias("t"),
    ).withColumn("own_bucket", F.floor(F.col("t") / width))
    # Each transfer opens windows in its own bucket and is a candidate for the previous one.
    copies = base.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.col("own_bucket").alias("bucket"), F.lit(True).alias("is_start")),
                F.struct((F.col("own_bucket") - 1).alias("bucket"), F.lit(False).alias("is_start")),
            )
        ).alias("copy"),
    ).select("client_id", "transfer_timestamp", "amount", "t", "copy.bucket", "copy.is_start")
    in_time = Window.partitionBy("client_id", "bucket").orderBy("t")
    until_end = in_time.rangeBetween(Window.unboundedPreceding, width - 1)
    before = in_time.rangeBetween(Window.unboundedPreceding, -1)

    def within(total: Column) -> Column:
        return total.over(until_end) - F.coalesce(total.over(before), F.lit(0))

    windows = (
        copies.withColumn("n", within(F.count(F.lit(1))))
        .withColumn("amt", F.when(within(F.count("amount")) > 0, within(F.sum("amount"))))
        .where(F.col("is_start"))
    )
    best = windows.groupBy("client_id").agg(
        F.max(
            F.struct(
                F.col("n"),
                F.coalesce(F.col("amt"), F.lit(0)).alias("a"),
                (-F.col("t")).alias("neg_t"),
                F.col("transfer_timestamp"),
                F.col("amt"),
            )
        ).alias("w")
    )
    return best.select(
        "client_id",
        F.col("w.transfer_timestamp").alias("window_start"),
        F.col("w.n").cast("bigint").alias("transfers_in_hour"),
        F.col("w.amt").cast(MONEY).alias("amount_in_hour"),
    )


def rail_daily_totals(notices: DataFrame) -> DataFrame:
    """Notices, distinct requests and value per (date, rail, status), as notified."""
    return notices.groupBy(
        F.to_date("transfer_timestamp").alias("business_date"),
        F.col("transfer_type").alias("rail"),
        "status",
    ).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("request_id").alias("requests"),
        F.sum("transfer_amt").cast(MONEY).alias("amount"),
    ).select(
        "business_date", "rail", "status", "notices",
        F.col("requests").cast("bigint").alias("requests"), "amount",
    )


def approx_distinct_payers(notices: DataFrame, cfg: ReconConfig = DEFAULT,
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying accounts per day (HyperLogLog++ sketches)."""
    return (
        notices.where(F.col("status") == cfg.credited)
        .where(F.col("remitter_ifsc").isNotNull() & F.col("remitter_account").isNotNull())
        .groupBy(F.to_date("transfer_timestamp").alias("business_date"))
        .agg(
            F.approx_count_distinct(F.struct("remitter_ifsc", "remitter_account"), rsd)
            .cast("double")
            .alias("distinct_payers"),
            F.count(F.lit(1)).alias("notices"),
        )
    )


def approx_amount_quantiles(credited: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 of credited amounts per rail.

    ``percentile_approx`` returns actual amounts with rank error at most
    n / accuracy, far inside one percent of the rail's transfers.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        credited.where(F.col("rail").isNotNull() & F.col("amount").isNotNull())
        .groupBy("rail")
        .agg(F.count(F.lit(1)).alias("transfers"), q.alias("q"))
        .select(
            "rail",
            "transfers",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def heavy_hitter_clients(credited: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Retailers holding at least ``threshold`` of all credited transfers.

    Counts are exact: a per-retailer count is one partial aggregate, and
    the total is a one-row aggregate joined to it, so the answer needs no
    sketch and is within any error bound.
    """
    all_clients = credited.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    # The total and the per-client counts share one aggregate (and its shuffle).
    total = all_clients.agg(F.sum("n").alias("n_total"))
    per_client = all_clients.where(F.col("client_id").isNotNull())
    return (
        per_client.crossJoin(F.broadcast(total))
        .where(F.col("n") >= F.lit(threshold) * F.col("n_total"))
        .select(
            "client_id",
            F.col("n").cast("double").alias("transfers_estimate"),
            (F.col("n") / F.col("n_total")).cast("double").alias("share"),
        )
    )


def audit_sample(credited: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible stratified sample: k = max(1, round(f x n)) per (date, rail).

    Each transfer gets a pseudo-random key in [0, 1) from a hash of (seed,
    request id); a stratum keeps its k smallest keys, so every subset of
    size k is equally likely and the same seed and input give the same
    sample. Only candidates under a per-stratum key bound (1.5 k + 10
    expected) are ranked, so no stratum is sorted whole; a stratum with
    fewer candidates than k is ranked in full, so the result stays exact.
    The NULL rail is its own stratum (NULL-safe join keys).
    """
    keyed = credited.select(
        "business_date", "rail", "request_id", "transfer_no", "client_id", "amount",
        ((F.xxhash64(F.lit(seed), "request_id").cast("double") + 2.0**63) / 2.0**64).alias("u"),
    )
    strata = (
        keyed.groupBy("business_date", "rail")
        .agg(F.count(F.lit(1)).alias("stratum_size"))
        .withColumn(
            "k",
            F.greatest(F.lit(1), F.round(F.lit(fraction) * F.col("stratum_size"))).cast("bigint"),
        )
        .withColumn("bound", F.least(F.lit(1.0), (F.col("k") * 1.5 + 10) / F.col("stratum_size")))
        .withColumnRenamed("business_date", "s_date")
        .withColumnRenamed("rail", "s_rail")
    )

    def same_stratum(df: DataFrame, other: DataFrame):
        return df["business_date"].eqNullSafe(other["s_date"]) & df["rail"].eqNullSafe(
            other["s_rail"]
        )

    joined = keyed.join(strata, same_stratum(keyed, strata)).drop("s_date", "s_rail")
    cand = joined.where(F.col("u") <= F.col("bound"))
    short = (
        cand.groupBy("business_date", "rail", "k")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") < F.col("k"))
        .select(F.col("business_date").alias("s_date"), F.col("rail").alias("s_rail"))
    )
    full = joined.join(short, same_stratum(joined, short), "left_semi")
    pool = cand.join(short, same_stratum(cand, short), "left_anti").unionByName(full)
    order = Window.partitionBy("business_date", "rail").orderBy("u", "request_id")
    return (
        pool.withColumn("pos", F.row_number().over(order))
        .where(F.col("pos") <= F.col("k"))
        .select(
            "business_date", "rail", "request_id", "transfer_no", "client_id", "amount",
            "stratum_size",
        )
    )


def duplicate_notifications(notices: DataFrame) -> DataFrame:
    """Groups of notices equal in every column but ``received_at`` (NULL equal)."""
    cols = [
        "request_id", "client_id", "transfer_unique_no", "transfer_type", "status",
        "transfer_amt", "transfer_timestamp", "remitter_ifsc", "remitter_account", "remarks",
    ]
    return (
        notices.groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("received_at").alias("distinct_received"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "request_id", "status", "transfer_amt", "transfer_timestamp", "copies",
            (F.col("copies") - F.col("distinct_received")).cast("bigint").alias("exact_copies"),
            "first_received_at", "last_received_at",
        )
    )


def rrn_agent_fanout(settlements: DataFrame) -> DataFrame:
    """RRNs settled to more than one agent (which fan out the reconciliation)."""
    return (
        distinct_settlements(settlements)
        .where(F.col("rrn_num").isNotNull())
        .groupBy("rrn_num")
        .agg(
            F.count_distinct("aggent_id").alias("agents"),
            F.sum("amount").cast(MONEY).alias("total_amount"),
            F.min("value_date").alias("first_value_date"),
            F.max("value_date").alias("last_value_date"),
            F.sort_array(F.collect_set("aggent_id")).alias("agent_list"),
        )
        .where(F.col("agents") >= 2)
        .select(
            "rrn_num", F.col("agents").cast("bigint").alias("agents"), "total_amount",
            "first_value_date", "last_value_date", "agent_list",
        )
    )


def statement_vs_settlement(
    backfill: DataFrame, settlements: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Statement product credits against settled amounts per RRN."""
    stmt = (
        backfill.where(F.col("txns_id") == cfg.product_code)
        .where(F.col("drcr_flag") == cfg.credit_flag)
        .where(F.col("rrn_num").isNotNull())
        .groupBy("rrn_num")
        .agg(F.sum("amount").alias("statement_amount"), F.lit(True).alias("in_statement"))
    )
    sett = (
        distinct_settlements(settlements)
        .where(F.col("rrn_num").isNotNull())
        .groupBy("rrn_num")
        .agg(F.sum("amount").alias("settlement_amount"), F.lit(True).alias("in_feed"))
    )
    joined = stmt.join(sett, "rrn_num", "full")
    s_amt = F.coalesce(F.col("statement_amount"), F.lit(0)).cast(MONEY)
    b_amt = F.coalesce(F.col("settlement_amount"), F.lit(0)).cast(MONEY)
    status = (
        F.when(F.col("in_feed").isNull(), "statement_only")
        .when(F.col("in_statement").isNull(), "settlement_only")
        .when(s_amt == b_amt, "equal")
        .otherwise("different")
    )
    return joined.select(
        "rrn_num",
        s_amt.alias("statement_amount"),
        b_amt.alias("settlement_amount"),
        (b_amt - s_amt).cast(MONEY).alias("difference"),
        status.alias("status"),
    )

