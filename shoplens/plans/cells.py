"""Versioned wide-column cells: load rows as cells, apply puts and deletes, scan versions.

A cell table is long: ``(row_key, family, qualifier, ts, value)``, one row per
stored version.  Deletes follow wide-column store rules: a row delete removes
every cell of the row at or before its time, a column delete every version of
the column at or before its time, and a latest-version delete only the newest
version at or before its time.  Only the newest ``versions`` versions of a
column are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n_per_group
from shoplens.plans import cdc
from shoplens.sources.tables import read_table

CELL_COLS = ["row_key", "family", "qualifier", "ts", "value"]
COLUMN_KEY = ["row_key", "family", "qualifier"]


def rows_to_cells(df: DataFrame, row_key: str, family: str, ts: str | int = 0,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot rows into cells; null values are not stored."""
    columns = list(columns or [c for c in df.columns if c != row_key and c != ts])
    t = F.col(ts) if isinstance(ts, str) else F.lit(ts)
    pairs = F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v")) for c in columns])
    cells = df.select(F.col(row_key).cast("string").alias("row_key"), t.cast("long").alias("ts"),
                      F.inline(pairs))
    return cells.where(F.col("v").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("q").alias("qualifier"), "ts", F.col("v").alias("value"))


def newest_versions(cells: DataFrame, versions: int = 1) -> DataFrame:
    ranked = top_n_per_group(cells, COLUMN_KEY, [F.desc("ts"), F.desc("value")], versions, rank_col="_v")
    return ranked.drop("_v")


def cell_mutations(cells: DataFrame, mutations: DataFrame, versions: int = 1) -> DataFrame:
    """Apply ``mutations`` (``CELL_COLS`` + ``op``) to ``cells``; keep the newest ``versions``.

    ``op`` is 'put', 'delete_row', 'delete_column' or 'delete_latest'.  Deletes
    are aggregated to one time per row or column before they meet the cells,
    so each is an equi-join against a table no larger than the deletes.
    """
    puts = cells.select(*CELL_COLS).unionByName(mutations.where(F.col("op") == "put").select(*CELL_COLS))
    row_del = (mutations.where(F.col("op") == "delete_row").groupBy("row_key", "family")
               .agg(F.max("ts").alias("_rd")))
    col_del = (mutations.where(F.col("op") == "delete_column").groupBy(*COLUMN_KEY)
               .agg(F.max("ts").alias("_cd")))
    kept = (puts.join(row_del, ["row_key", "family"], "left").join(col_del, COLUMN_KEY, "left")
            .where((F.col("_rd").isNull() | (F.col("ts") > F.col("_rd")))
                   & (F.col("_cd").isNull() | (F.col("ts") > F.col("_cd"))))
            .select(*CELL_COLS))
    latest = mutations.where(F.col("op") == "delete_latest").select(*COLUMN_KEY, F.col("ts").alias("_lt"))
    hit = (kept.join(latest, COLUMN_KEY).where(F.col("ts") <= F.col("_lt"))
           .groupBy(*COLUMN_KEY, "_lt").agg(F.max("ts").alias("ts")).select(*COLUMN_KEY, "ts").distinct())
    kept = kept.join(hit, [*COLUMN_KEY, "ts"], "left_anti")
    return newest_versions(kept, versions)


def cell_scan(cells: DataFrame, keys: DataFrame | None = None, family: str | None = None,
              qualifiers: Sequence[str] | None = None, versions: int = 1) -> DataFrame:
    """Scan cells: optionally only some row keys (a semi-join), one family and some qualifiers.

    With ``qualifiers`` and one version the result is pivoted to one column per
    qualifier (explicit pivot values, so no extra pass to find them).
    """
    c = cells
    if family is not None:
        c = c.where(F.col("family") == family)
    if qualifiers is not None:
        c = c.where(F.col("qualifier").isin(list(qualifiers)))
    if keys is not None:
        c = c.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    c = newest_versions(c, versions)
    if qualifiers is not None and versions == 1:
        return c.groupBy("row_key", "family").pivot("qualifier", list(qualifiers)).agg(F.first("value"))
    return c


def dimension_cells(changes: DataFrame, rules: DataFrame, versions: int = 3) -> DataFrame:
    """Dimension change records applied as cell mutations: the newest versions of every column.

    Each insert or update of a dimension row puts its kept columns at time
    ``seq``; a delete removes the row's cells up to its ``seq``.
    """
    dims = cdc.dimension_changes(changes, rules)
    puts = dims.where(F.col("op_type") != "delete").select(
        F.col("id").alias("row_key"), F.col("sink_table").alias("family"), F.col("seq").alias("ts"),
        F.explode("data").alias("qualifier", "value")).where(F.col("value").isNotNull()) \
        .withColumn("op", F.lit("put"))
    deletes = dims.where(F.col("op_type") == "delete").select(
        F.col("id").alias("row_key"), F.col("sink_table").alias("family"), F.lit(None).cast("string").alias("qualifier"),
        F.col("seq").alias("ts"), F.lit(None).cast("string").alias("value"), F.lit("delete_row").alias("op"))
    empty = puts.limit(0).select(*CELL_COLS)
    return cell_mutations(empty, puts.select(*CELL_COLS, "op").unionByName(deletes), versions)


def run_dimension_cells(spark, folder: str) -> DataFrame:
    return dimension_cells(read_table(spark, folder, "db_changes"), read_table(spark, folder, "table_rules"))


DIMENSION_CELLS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (seq) seq, table_name,
         CASE WHEN op_type = 'bootstrap-insert' THEN 'insert' ELSE op_type END AS op_type, data
  FROM db_changes
  WHERE table_name IS NOT NULL AND data IS NOT NULL AND json_valid(data) AND json_type(data) = 'OBJECT'),
r AS (SELECT * FROM table_rules WHERE sink_type = 'hbase'),
dr AS (SELECT source_table, min(sink_table) AS sink_table, min(sink_columns) AS sink_columns,
              min(sink_pk) AS sink_pk FROM r GROUP BY 1),
puts AS (
  SELECT json_extract_string(c.data, '$."' || r.sink_pk || '"') AS row_key, r.sink_table AS family, c.seq AS ts,
         k AS qualifier, json_extract_string(c.data, '$."' || k || '"') AS value
  FROM c JOIN r ON c.table_name = r.source_table AND c.op_type = r.operate_type,
       unnest(json_keys(c.data)) t(k)
  WHERE list_contains(list_transform(string_split(r.sink_columns, ','), lambda x: trim(x)), k)
    AND json_type(c.data, '$."' || k || '"') <> 'NULL'),
dels AS (
  SELECT json_extract_string(c.data, '$."' || dr.sink_pk || '"') AS row_key, dr.sink_table AS family,
         max(c.seq) AS d
  FROM c JOIN dr ON c.table_name = dr.source_table WHERE c.op_type = 'delete' GROUP BY 1, 2),
kept AS (SELECT p.* FROM puts p LEFT JOIN dels USING (row_key, family)
         WHERE p.row_key IS NOT NULL AND (dels.d IS NULL OR p.ts > dels.d)),
v AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS k FROM kept)
SELECT row_key, family, qualifier, ts, value FROM v WHERE k <= 3
"""
