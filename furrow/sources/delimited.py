"""Lossless reading and writing of delimited text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.conform import conform_to_schema
from furrow.schemas import Schema

# Null is written as \N. Backslashes and line breaks inside values are escaped, so that a record is
# always one line and Spark can split a large file between tasks.
NULL_TEXT = r"\N"
ESCAPES = {"\\": r"\x5c", "\n": r"\x0a", "\r": r"\x0d", "\0": r"\x00"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Export all columns as strings to delimited files with headers in a new folder."""

    def escape_column(name: str):
        column = F.col(name).cast("string")
        for character, escaped in ESCAPES.items():
            column = F.replace(column, F.lit(character), F.lit(escaped))
        return column.alias(name)

    df.select(*map(escape_column, df.columns)).write.options(
        **_CSV_OPTIONS, sep=separator
    ).csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, schema: Schema, separator: str = ","
) -> DataFrame:
    """Read an export and conform it by column name; malformed records or values fail the job."""

    def unescape_column(name: str):
        column = F.col(name)
        for character, escaped in reversed(ESCAPES.items()):
            column = F.replace(column, F.lit(escaped), F.lit(character))
        return column.alias(name)

    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, mode="FAILFAST", enforceSchema=False
    )
    raw_df = reader.csv(folder)
    return conform_to_schema(
        raw_df.select(*map(unescape_column, raw_df.columns)), schema
    )
