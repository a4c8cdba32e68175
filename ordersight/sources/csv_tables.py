"""Importing the raw tables from CSV exports.

An export is one CSV file (or a folder of them) per table: UTF-8 with a
header, fields quoted where needed and quotes inside fields doubled.  Columns
are found by name, so their order and any extra ones don't matter.  The
import writes each table as Parquet with its declared types; the folder it
writes is what every other job of this package reads.

Quoted fields may hold line breaks, so only the reader that starts at the top
of a file knows where its rows begin: each file is read by one task.  Large
tables should be exported as several files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.sources.tables import (ORDERED_TABLES, SCHEMAS, TABLE_NAMES, EmptyTableError,
                                       read_table, table_path)

#: Fields that stand for a missing value, quoted or not.
NULL_WORDS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
              "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"]


class MissingColumnError(ValueError):
    """An export lacks a column that its table declares."""


def _typed(table: str, field: T.StructField) -> Column:
    """The column as its declared type; a value that can't be read as one
    fails the job instead of turning into a null."""
    text = F.when(~F.col(field.name).isin(NULL_WORDS), F.col(field.name))
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, T.IntegerType):
        # Exports write whole numbers of a column with gaps as 12.0.
        number = text.try_cast("double")
        value = F.coalesce(value, F.when(number == F.floor(number), number.try_cast("int")))
    message = F.concat(F.lit(f"{table}.{field.name} holds no {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(field.dataType)
                  ).otherwise(value).alias(field.name)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The export of ``table`` at ``path`` with the table's declared columns
    and types.  Blanks at the edges of fields, commas, quotes and line breaks
    inside them stay as they are."""
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8",
                         enforceSchema=False, ignoreLeadingWhiteSpace=False,
                         ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
    if not raw.columns:
        raise EmptyTableError(f"input table '{table}' is empty")
    missing = [f.name for f in SCHEMAS[table] if f.name not in raw.columns]
    if missing:
        raise MissingColumnError(f"the export of '{table}' has no column {', '.join(missing)}")
    columns = [_typed(table, field) for field in SCHEMAS[table]]
    if table not in ORDERED_TABLES:
        return raw.select(*columns)
    place = [F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row")]
    return raw.select(*columns, *place).orderBy("_file", "_row").drop("_file", "_row")


def _summary(table: str, rows: DataFrame) -> DataFrame:
    """One row per column of ``rows``: how much of it is filled, and with how
    many characters or which total."""
    found = []
    for field in SCHEMAS[table]:
        column, kind = F.col(field.name), field.dataType
        characters, total = F.lit(None).cast("long"), F.lit(None).cast("double")
        if isinstance(kind, T.StringType):
            characters = F.coalesce(F.sum(F.char_length(F.translate(column, "\r\n", ""))), F.lit(0))
        elif isinstance(kind, T.TimestampNTZType):
            start = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
            # Microseconds of some thousand rows add up to more than a long holds.
            passed = F.timestamp_diff("MICROSECOND", start, column).cast("decimal(20,0)")
            total = F.coalesce(F.sum(passed).cast("double") / 1e6, F.lit(0.0))
        else:
            total = F.coalesce(F.sum(column).cast("double"), F.lit(0.0))
        found.append(F.struct(F.lit(table).alias("table"), F.lit(field.name).alias("column"),
                              F.count(F.lit(1)).alias("rows"), F.count(column).alias("filled"),
                              characters.alias("characters"), total.alias("total")))
    return rows.agg(F.array(*found).alias("found")).select(F.inline("found"))


def import_tables(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Import the nine exports ``exports/<table>.csv`` into the folder ``out``
    and report what arrived.

    Returns one row per table and column: ``table``, ``column``, ``rows``
    (repeated ones too), ``filled`` (values that aren't null), ``characters``
    (of a text column, without line breaks) and ``total`` (the sum of a
    number column, or of the seconds since 1970 of a time column).  The first
    table without rows stops the import before anything is written; so does a
    number or time that can't be read, naming its column.
    """
    tables = {name: read_csv_table(spark, f"{exports.rstrip('/')}/{name}.csv", name) for name in TABLE_NAMES}
    for name, rows in tables.items():
        if rows.isEmpty():
            raise EmptyTableError(f"input table '{name}' is empty")
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(table_path(out, name))
    return reduce(DataFrame.unionByName,
                  [_summary(name, read_table(spark, out, name)) for name in TABLE_NAMES])
