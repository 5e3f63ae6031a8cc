"""Delimited text files that give back every value exactly.

Fields and list elements are separated by one character each.  Characters
that would be mistaken for a separator or a line's end are written as a
backslash and a letter, as are a null, a null list and an empty list, so all of
them, empty text and a list of one empty text stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

FIELD, ELEMENT = "^", "|"
#: The letter that stands for each character after a backslash.  The backslash comes first in writing, last in reading.
MARKS = {"\\": "s", FIELD: "f", ELEMENT: "e", "\n": "n", "\r": "r"}
NULL, NULL_LIST, EMPTY_LIST = r"\N", r"\L", r"\E"


def _written(value: Column) -> Column:
    for character, mark in MARKS.items():
        value = F.replace(value, F.lit(character), F.lit("\\" + mark))
    return F.coalesce(value, F.lit(NULL))


def _read(text: Column) -> Column:
    value = text
    for character, mark in reversed(MARKS.items()):
        value = F.replace(value, F.lit("\\" + mark), F.lit(character))
    return F.when(text != NULL, value)


def write_feed(rows: DataFrame, path: str) -> None:
    """Write plain columns and lists of text, in column order, in place of what ``path`` held."""
    def field(name: str) -> Column:
        if not isinstance(rows.schema[name].dataType, ArrayType):
            return _written(F.col(name).cast("string"))
        elements = F.array_join(F.transform(name, _written), ELEMENT)
        return F.when(F.col(name).isNull(), NULL_LIST).when(F.size(name) == 0, EMPTY_LIST).otherwise(elements)

    rows.select(F.concat_ws(FIELD, *map(field, rows.columns)).alias("value")).write.mode("overwrite").text(path)


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a feed, with the schema that they were written with."""
    fields = F.split("value", "\\" + FIELD, -1)

    def column(at: int, name: str) -> Column:
        text, kind = fields[at], schema[name].dataType
        if not isinstance(kind, ArrayType):
            return _read(text).cast(kind).alias(name)
        elements = F.transform(F.split(text, "\\" + ELEMENT, -1), _read)
        return F.when(text == EMPTY_LIST, F.array().cast(kind)).when(text != NULL_LIST, elements).alias(name)

    return spark.read.text(path).select(*(column(k, name) for k, name in enumerate(schema.names)))
