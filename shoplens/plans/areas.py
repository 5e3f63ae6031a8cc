"""Top products per area with the share of their top cities.

Inputs: clicks ``(product_id, city_id)``, products ``(product_id,
product_name)`` and cities ``(city_id, city_name, area)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n_per_group


def share_remark(counts, total, top: int = 2):
    """Text like 'A 50%, B 33%, other 17%' from an array of (clicks, name) structs.

    Cities are ordered by clicks descending then name; percentages are
    floored; 'other' takes the remainder and appears only beyond ``top`` cities.
    """
    ordered = F.array_sort(counts, lambda a, b: F.when(a["c"] > b["c"], -1).when(a["c"] < b["c"], 1)
                           .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0))
    head = F.slice(ordered, 1, top)
    pct = F.transform(head, lambda x: F.struct(x["name"].alias("name"),
                                               F.floor(x["c"] * 100 / total).alias("p")))
    listed = F.array_join(F.transform(pct, lambda x: F.concat(x["name"], F.lit(" "),
                                                              x["p"].cast("string"), F.lit("%"))), ", ")
    rest = F.lit(100) - F.aggregate(pct, F.lit(0).cast("long"), lambda a, x: a + x["p"])
    return F.when(F.size(counts) > top, F.concat(listed, F.lit(", other "), rest.cast("string"), F.lit("%"))) \
        .otherwise(listed)


def area_top_products(clicks: DataFrame, products: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Clicks per area and product name, ``rank() <= n`` per area (ties kept), with a city remark.

    Clicks are counted per (area, product name, city) in one aggregate; the
    product and area totals and the city list are rolled up from it.
    """
    j = clicks.join(products, "product_id").join(cities, "city_id")
    per_city = j.groupBy("area", "product_name", "city_name").agg(F.count(F.lit(1)).alias("c"))
    per = per_city.groupBy("area", "product_name").agg(
        F.sum("c").cast("long").alias("clicks"),
        F.collect_list(F.struct("c", F.col("city_name").alias("name"))).alias("_cities"))
    ranked = top_n_per_group(per, ["area"], [F.desc("clicks")], n, ties="share")
    return ranked.select("area", "product_name", "clicks", F.col("rank").cast("int"),
                         share_remark(F.col("_cities"), F.col("clicks")).alias("city_remark"))
