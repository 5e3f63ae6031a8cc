"""Traffic totals per phone: upload, download and their sum, and the top phones.

Input is a traffic table ``(phone, up, down)`` of byte counts per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n


def traffic_totals(records: DataFrame) -> DataFrame:
    t = records.groupBy("phone").agg(F.sum("up").cast("long").alias("up"),
                                     F.sum("down").cast("long").alias("down"))
    return t.withColumn("total", F.col("up") + F.col("down"))


def top_traffic_phones(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` phones with most total traffic; ties go to the larger phone."""
    top = top_n(totals, [F.desc("total"), F.desc("phone")], n)
    return top.select(F.col("rank").cast("int"), "phone", "up", "down", "total")
