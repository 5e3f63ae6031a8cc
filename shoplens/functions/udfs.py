"""User functions usable from SQL and the DataFrame API, kept inside the JVM.

Scalar and table functions are SQL functions (``CREATE TEMPORARY FUNCTION ...
RETURN``), so the optimizer sees through them and they run in generated code;
no Python runs per row.  The user-defined mean is a partial aggregate (sum and
count merged across tasks, then divided), so a hot key never sends all its
values to one place.  ``map_partitions`` is the escape hatch for per-partition
setup and teardown around Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_32 = 4294967296

# a value in [0, 2^32) as a signed 32-bit int
TO_INT32_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION to_int32(x BIGINT) RETURNS INT
RETURN CAST(CASE WHEN x >= 2147483648L THEN x - {TWO_32}L ELSE x END AS INT)
"""

# Java's String.hashCode: h = 31 * h + c over the UTF-16 code units, wrapping at 32 bits
JAVA_HASH_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION java_hash(s STRING) RETURNS INT
RETURN CASE WHEN s = '' THEN 0 ELSE to_int32(aggregate(
  transform(sequence(0, octet_length(encode(s, 'UTF-16BE')) DIV 2 - 1),
            i -> CAST(conv(hex(substring(encode(s, 'UTF-16BE'), 2 * i + 1, 2)), 16, 10) AS BIGINT)),
  0L, (h, c) -> pmod(h * 31 + c, {TWO_32}L))) END
"""

JAVA_HASH_TIMES_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION java_hash_times(s STRING, factor INT) RETURNS INT
RETURN to_int32(pmod(CAST(java_hash(s) AS BIGINT) * factor, {TWO_32}L))
"""

SPLIT_PARTS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_parts(s STRING, sep STRING)
RETURNS TABLE (word STRING, length INT)
RETURN SELECT w, length(w) FROM (SELECT explode(split(s, sep, -1)) AS w)
"""


def register_functions(spark: SparkSession) -> list[str]:
    """Create the session's SQL functions; returns their names."""
    for ddl in [TO_INT32_SQL, JAVA_HASH_SQL, JAVA_HASH_TIMES_SQL, SPLIT_PARTS_SQL]:
        spark.sql(ddl)
    return ["to_int32", "java_hash", "java_hash_times", "split_parts"]


def java_hash_times(col: str, factor: int = 23) -> Column:
    """The SQL function as a column expression (call ``register_functions`` first)."""
    return F.expr(f"java_hash_times({col}, {int(factor)})")


def split_parts(df: DataFrame, col: str, sep: str = "_") -> DataFrame:
    """Lateral ``(word, length)`` rows of ``col`` split on ``sep``, one per part (built-in generator)."""
    parts = F.transform(F.split(F.col(col), sep, -1), lambda w: F.struct(w.alias("word"), F.length(w).alias("length")))
    return df.select("*", F.inline(parts))


def average(df: DataFrame, keys: Sequence[str], col: str, integer: bool = False) -> DataFrame:
    """User-defined mean per key: buffers (sum, count) merge across tasks, then finish.

    ``integer=True`` truncates like a mean over longs.
    """
    g = df.groupBy(*keys).agg(F.sum(col).alias("_s"), F.count(col).alias("_n"))
    mean = F.expr("CAST(_s AS BIGINT) div _n") if integer else (F.col("_s") / F.col("_n")).cast("double")
    return g.select(*keys, mean.alias("avg"))


def map_partitions(df: DataFrame, fn: Callable[[pa.RecordBatch, object], pa.RecordBatch], schema: str,
                   setup: Callable[[], object] | None = None,
                   teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Transform Arrow batches with a resource set up once per partition and released at its end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup() if setup else None
        try:
            for b in batches:
                yield fn(b, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInArrow(run, schema)


def name_hash_codes(products: DataFrame) -> DataFrame:
    """Each catalog product with its name's hash code times 23 (the registered SQL function)."""
    register_functions(products.sparkSession)
    return (products.dropDuplicates(["product_id"])
            .select("product_id", "name", java_hash_times("name", 23).alias("hash23")))


def run_name_hash_codes(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.sources.tables import read_table
    return name_hash_codes(read_table(spark, folder, "products"))
