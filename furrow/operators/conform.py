"""Conform a DataFrame to a declared schema by column name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.errors import BadDataError
from furrow.schemas import Schema

_INTEGER_TYPES = ("smallint", "int", "bigint")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order, cast them to the declared types and drop any others.

    A missing column raises immediately. A value that cannot be cast fails the job that reads it,
    whether or not the session is in ANSI mode.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing_cols = [name for name in schema if name not in source_types]
    if missing_cols:
        raise BadDataError(f"Missing columns: {', '.join(missing_cols)}")
    if all(source_types[name] == dtype for name, dtype in schema.items()):
        return df if df.columns == list(schema) else df.selectExpr(*schema)
    return df.select(
        *(
            _checked_cast(name, source_types[name], schema[name]).alias(name)
            for name in schema
        )
    )


def _checked_cast(name: str, source_type: str, target_type: str) -> Column:
    value = F.col(name)
    if source_type == target_type:
        return value
    cast_value = value.try_cast(target_type)
    is_invalid = value.isNotNull() & cast_value.isNull()
    if target_type in _INTEGER_TYPES and source_type.startswith(
        ("decimal", "double", "float")
    ):
        is_invalid |= cast_value != value
    message = F.concat(
        F.lit(f"{name} does not fit {target_type}: "), value.cast("string")
    )
    return F.when(is_invalid, F.raise_error(message)).otherwise(cast_value)
