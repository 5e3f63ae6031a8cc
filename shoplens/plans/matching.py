"""Two streams whose rows belong together if they come close enough in time, with an output for those left alone.

An order waits for its payment and a payment for its receipt.  A row's wait is
over once the newest event time seen has passed its deadline; if nothing
matched it until then, it goes to the output of its side.  A match that comes
later still goes to the output of matches, and the readers then leave the row out
of the unmatched ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import orders
from shoplens.plans.streams import read_batches, run_available
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_stream_table
from shoplens.streaming.store import PartStore, SnapshotStore, time_part, unseen

ROWS = "key string, at bigint"
MATCHES = "key string, first_at bigint, second_at bigint"
SIDES = ("first", "second")
#: Later than every deadline: what the clock shows once no more rows can come.
END = 1 << 62
#: In microseconds; no part of a store is shorter.
HOUR = 3_600_000_000


def events_of(rows: DataFrame, side: str, key: str, time: str) -> DataFrame:
    """Rows as ``match_stream`` takes them: a side, a key and a time, in microseconds."""
    return rows.select(F.lit(side).alias("side"), F.col(key).cast("string").alias("key"), F.unix_micros(time).alias("at"))


def match_stream(events: DataFrame, out: str, earliest: int, latest: int, finish: bool = True) -> None:
    """Match rows of two sides with one key when ``second - first`` is from ``earliest`` to ``latest`` microseconds.

    ``events`` has (side, key, at); rows without a key or time match nothing and
    are left out, and repeated rows count once.  Rows are stored by time, so a
    batch reads only the parts near its own times and those whose deadline passes.
    With ``finish``, rows still waiting when the input ends have waited in vain;
    if more input follows, they can still be matched.
    """
    spark = events.sparkSession
    stores = {s: PartStore(spark, f"{out}/{s}_rows", ROWS, time_part(F.floor(F.col("at") / 1000))) for s in SIDES}
    clock = SnapshotStore(spark, f"{out}/clock", "at bigint")
    # How far the partner's time can lie from a row's own.
    reach = {"first": (earliest, latest), "second": (-latest, -earliest)}

    def other(side: str) -> str:
        return SIDES[1 - SIDES.index(side)]

    def partners(rows: DataFrame, side: str, version: int) -> DataFrame:
        """Stored rows of the other side that may match these, from batches before ``version``."""
        store = stores[other(side)]
        low, high = F.col("at") + reach[side][0], F.col("at") + reach[side][1]
        times = F.array_append(F.sequence(low, high, F.lit(HOUR)), high)
        return store.read(version, store.parts_of(rows.select(F.explode(times).alias("at"))))

    def joined(rows: DataFrame, found: DataFrame, side: str, how: str) -> DataFrame:
        a, b = rows.alias("a"), found.alias("b")
        gap = F.col("b.at") - F.col("a.at")
        return a.join(b, (F.col("a.key") == F.col("b.key")) & gap.between(*reach[side]), how)

    def write(rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

    def alone(side: str, after: int, until: int, version: int) -> DataFrame:
        """Rows whose deadline lies after ``after`` and not after ``until``, and that have no partner so far."""
        wait = max(0, reach[side][1])
        names = [p for p in stores[side].files(version + 1) if _ends(p) + wait > after]
        due = stores[side].read(version + 1, names).where((F.col("at") + wait > after) & (F.col("at") + wait <= until))
        return joined(due, partners(due, side, version + 1), side, "left_anti")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if clock.has(batch_id):
            return
        batch = batch.where("key is not null and at is not null")
        new = {s: unseen(batch.where(F.col("side") == s).select("key", "at"), ["key", "at"], stores[s], batch_id).persist()
               for s in SIDES}
        late = joined(new["first"], partners(new["first"], "first", batch_id).unionByName(new["second"]), "first", "inner").select(
            F.col("a.key").alias("key"), F.col("a.at").alias("first_at"), F.col("b.at").alias("second_at"))
        early = joined(new["second"], partners(new["second"], "second", batch_id), "second", "inner").select(
            F.col("a.key").alias("key"), F.col("b.at").alias("first_at"), F.col("a.at").alias("second_at"))
        write(late.unionByName(early), "matches", batch_id)
        before = clock.read(before=batch_id).agg(F.max("at")).first()[0] or -END
        now = max(before, batch.agg(F.max("at")).first()[0] or before)
        for side in SIDES:
            overdue = new[side].where(F.col("at") + max(0, reach[side][1]) <= before)
            lost = joined(overdue, partners(overdue, side, batch_id + 1), side, "left_anti")
            write(alone(side, before, now, batch_id).unionByName(lost), f"{side}_alone", batch_id)
            new[side].unpersist()
        clock.write(spark.createDataFrame([(now,)], "at bigint"), batch_id)

    run_available(events, handle, f"{out}/_checkpoint")
    if finish and clock.versions():
        last = clock.versions()[-1]
        for side in SIDES:
            write(alone(side, clock.read().first().at, END, last), f"{side}_alone", -1)


def _ends(part: str) -> int:
    """A time, in microseconds, before which all rows of a part lie."""
    import datetime as dt

    start = dt.datetime.strptime(part, "%Y%m%d%H").replace(tzinfo=dt.timezone.utc)
    return int(start.timestamp() + 86_400) * 1_000_000


def matches(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/matches", MATCHES)


def unmatched(spark: SparkSession, out: str, side: str) -> DataFrame:
    """(key, at) of the rows of one side that waited in vain, without those matched later."""
    found = matches(spark, out).select("key", F.col(f"{side}_at").alias("at"))
    return read_batches(spark, f"{out}/{side}_alone", ROWS).distinct().join(found, ["key", "at"], "left_anti")


# orders and their payments ----------------------------------------------------------

def order_timeout_stream(order_info: DataFrame, payment_info: DataFrame, out: str, within_s: int = 900) -> None:
    """Orders paid within ``within_s`` seconds of their creation go to one output, the others to a second one."""
    created = order_info.withColumn("at", orders.ts("create_time"))
    paid = payment_info.withColumn("at", orders.ts("callback_time"))
    match_stream(events_of(created, "first", "id", "at").unionByName(events_of(paid, "second", "order_id", "at")), out,
                 0, within_s * 1_000_000 - 1)


def order_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """One row per created order, from both outputs: when it was first paid in time, or that it timed out."""
    paid = matches(spark, out).groupBy("key", "first_at").agg(F.min("second_at").alias("pay_at"))
    late = unmatched(spark, out, "first").select("key", F.col("at").alias("first_at"), F.lit(None).cast("long").alias("pay_at"))
    return paid.unionByName(late).select(
        F.col("key").cast("long").alias("order_id"), F.timestamp_micros("first_at").alias("create_time"),
        F.timestamp_micros("pay_at").alias("pay_time"), F.when(F.col("pay_at").isNull(), "timeout").otherwise("paid").alias("status"))


def run_order_timeout(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "order_timeout")
    order_timeout_stream(read_stream_table(spark, folder, "order_info"), read_stream_table(spark, folder, "payment_info"), out)
    return order_outcomes(spark, out)


# payments and their receipts --------------------------------------------------------

def reconcile_stream(events: DataFrame, out: str, wait_s: int = 5) -> None:
    """Match payments (side 'first') with receipts less than ``wait_s`` seconds away; the rest goes to two outputs."""
    match_stream(events, out, 1 - wait_s * 1_000_000, wait_s * 1_000_000 - 1)


def reconciled(spark: SparkSession, out: str) -> DataFrame:
    """All three outputs: matched pairs, payments without a receipt and receipts without a payment."""
    nothing = F.lit(None).cast("long")
    rows = matches(spark, out).select("key", F.lit("matched").alias("status"), "first_at", "second_at").union(
        unmatched(spark, out, "first").select("key", F.lit("unmatched_pay"), "at", nothing)).union(
        unmatched(spark, out, "second").select("key", F.lit("unmatched_receipt"), nothing, "at"))
    return rows.select(F.col("key").alias("tx_id"), "status", F.timestamp_micros("first_at").alias("pay_ts"),
                       F.timestamp_micros("second_at").alias("receipt_ts"))
