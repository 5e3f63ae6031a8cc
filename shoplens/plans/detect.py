"""Pattern detection on event streams: repeated login failures and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sequence import with_neighbor

SEQ_BUCKET_US = 60_000_000


def login_failures(logins: DataFrame, within_s: int = 2) -> DataFrame:
    """Pairs of adjacent failed logins of a user less than ``within_s`` apart.

    Input: ``(user_id, event_id, ts, failed boolean)``.  The previous event of
    the same user comes from the bucketed neighbour operator; a success in
    between breaks adjacency and pairs may overlap.
    """
    d = logins.withColumn("_t", F.unix_micros("ts"))
    n = with_neighbor(d, ["user_id"], ["_t", "event_id"], "_t", SEQ_BUCKET_US,
                      ["failed", "event_id", "ts", "_t"], "prev")
    hit = (F.col("failed") & F.col("prev_failed")
           & (F.col("_t") - F.col("prev__t") < within_s * 1_000_000))
    return n.where(hit).select("user_id", F.col("prev_event_id").alias("first_event_id"),
                               F.col("prev_ts").alias("first_ts"), F.col("event_id").alias("second_event_id"),
                               F.col("ts").alias("second_ts"))


def reconcile_transactions(pays: DataFrame, receipts: DataFrame, wait_s: int = 5) -> DataFrame:
    """Match pays and receipts by transaction id; report unmatched ones of each kind.

    Inputs: ``(tx_id, ts, event_id)``.  Each transaction's first pay and first
    receipt (by ts, then id) are used; they match when less than ``wait_s``
    apart.
    """

    def first(df, name):
        return df.groupBy("tx_id").agg(F.min_by("ts", F.struct("ts", "event_id")).alias(name))

    j = first(pays, "pay_ts").join(first(receipts, "receipt_ts"), "tx_id", "full")
    gap = F.abs(F.unix_micros("receipt_ts") - F.unix_micros("pay_ts"))
    matched = F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull() & (gap < wait_s * 1_000_000)
    rows = F.when(matched, F.array(F.struct(F.lit("matched").alias("status"), F.col("pay_ts").alias("p"),
                                            F.col("receipt_ts").alias("r")))).otherwise(F.filter(F.array(
        F.struct(F.lit("unmatched_pay").alias("status"), F.col("pay_ts").alias("p"),
                 F.lit(None).cast("timestamp").alias("r")),
        F.struct(F.lit("unmatched_receipt").alias("status"), F.lit(None).cast("timestamp").alias("p"),
                 F.col("receipt_ts").alias("r"))), lambda s: s["p"].isNotNull() | s["r"].isNotNull()))
    return j.select("tx_id", F.inline(rows)).select(
        "tx_id", "status", F.col("p").alias("pay_ts"), F.col("r").alias("receipt_ts"))
