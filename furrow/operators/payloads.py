"""Parse and validate the JSON payloads of the three feeds.

A single pass produces each payload's typed content and its rejection ``reason``, which is null for
valid payloads. Nearly all payloads match their declared schema, contain only plain numbers and are
parsed directly. The rest use a fallback that reads every number as its original string.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.feeds import SOIL, Feed
from furrow.functions.documents import (
    parse_exact_decimal,
    has_value,
    is_number,
    is_object,
    parse_document,
    quote_numbers,
    extract_path,
    extract_path_strict,
)
from furrow.functions.text import lookup_value
from furrow.functions.times import parse_wall_clock
from furrow.operators.rows import with_pushdown_barrier, get_latest_per_key
from furrow.schemas import (
    HOURLY_MEASURE_TYPE,
    SOIL_DIVISORS,
    SOIL_MEASURE_TYPE,
    SOIL_MEASURES,
)

# Rejection reasons in priority order. If several apply, the first is reported.
REJECT_REASONS = (
    "not_json",  # null, or not exactly one JSON object
    "bad_shape",  # hours, layers or a soil layer's depths are present but not an array
    "bad_number",  # a value to load is not null, a number or a quoted number
    "bad_time",  # an hour's time is not a valid ISO date-time
    "out_of_range",  # a value does not fit its decimal column
)

# Maps a subset of the rejection reasons to the conditions that trigger them.
ErrorConditions = dict[str, Column]

# Precise enough for a soil mean to round correctly after scaling.
_UNSCALED_TYPE = "decimal(28,20)"

# Deduplication key for hourly readings, and the ordering that determines the latest one.
READING_KEY = ["meteo_location_id", "meteo_time"]
READING_ORDER = ["created_on", "meteo_landing_id", "hour_index"]
READING_DATE = "reading_date"


def parse_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Add a rejection ``reason`` and a ``readings`` array of typed hours or soil layer means.

    Only invalid payloads keep their raw text, which makes the result cheap to cache.
    """
    parsed, errors = (
        _parse_layers(payloads) if feed is SOIL else _parse_hours(payloads, feed)
    )
    reason = F.coalesce(
        *(F.when(errors[name], name) for name in REJECT_REASONS if name in errors)
    )
    validated = with_pushdown_barrier(parsed, reason=reason, readings=F.col("typed"))
    invalid_text = F.when(F.col("reason").isNotNull(), F.col(feed.payload))
    return validated.select(*payloads.columns, "reason", "readings").withColumn(
        feed.payload, invalid_text
    )


def filter_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Return the parsed payloads that passed validation."""
    return parsed.filter(F.col("reason").isNull())


def payload_key_columns(feed: Feed) -> list[Column]:
    """Return ``feed``, ``source_id`` and ``meteo_landing_id`` columns for multi-feed tables."""
    landing_id = (
        F.lit(None).cast("bigint") if feed is SOIL else F.col("meteo_landing_id")
    )
    return [
        F.lit(feed.name).alias("feed"),
        F.col(feed.source_column).alias("source_id"),
        landing_id.alias("meteo_landing_id"),
    ]


def get_quarantine_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid payloads, unmodified, in the quarantine schema shared by all feeds."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *payload_key_columns(feed),
        "created_on",
        "reason",
        F.col(feed.payload).alias("payload"),
    )


def flatten_hours(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads to one row per hour, with the array position as ``hour_index``."""
    lineage_cols = ["meteo_landing_id", "meteo_location_id", "created_on"]
    hours = filter_valid_payloads(parsed).select(
        *lineage_cols, F.posexplode("readings").alias("hour_index", "hour")
    )
    return hours.select(*lineage_cols, "hour_index", "hour.*")


def get_latest_readings(hours: DataFrame, by_day: bool = False) -> DataFrame:
    """Deduplicate flattened hours, keeping the latest row per location and time.

    With ``by_day``, add ``reading_date`` and repartition by location and date, so a downstream
    daily aggregation needs no second shuffle.
    """
    readings = hours.filter(F.col("meteo_time").isNotNull())
    if not by_day:
        return get_latest_per_key(readings, READING_KEY, READING_ORDER)
    day_key = ["meteo_location_id", READING_DATE]
    partitioned = readings.withColumn(
        READING_DATE, F.col("meteo_time").cast("date")
    ).repartition(*day_key)
    tiebreakers = [
        name for name in hours.columns if name not in (*READING_KEY, *READING_ORDER)
    ]
    window = Window.partitionBy(*day_key, "meteo_time").orderBy(
        *map(F.desc, READING_ORDER + tiebreakers)
    )
    return (
        partitioned.withColumn("age", F.row_number().over(window))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def pivot_soil_profiles(parsed: DataFrame) -> DataFrame:
    """Pivot valid soil payloads to one row per field and depth, keeping each measure's maximum."""
    means = filter_valid_payloads(parsed).select("field_id", F.inline("readings"))
    measures = [
        F.max(F.when(F.col("layer") == name, F.col("value"))).alias(name)
        for name in SOIL_MEASURES
    ]
    return means.groupBy("field_id", "soil_depth").agg(*measures)


def _parse_array(
    payloads: DataFrame, feed: Feed, path: str, element_ddl: str, number_type: str
) -> tuple[DataFrame, ErrorConditions]:
    """Parse the array at ``path``. ``element_ddl`` uses ``{number}`` for numeric types.

    Populates either ``regular`` with typed numbers or, as a fallback, ``document`` and ``texts``.
    """
    text = F.col(feed.payload)
    document = F.col("document")
    typed_ddl, text_ddl = (
        f"array<{element_ddl.format(number=dtype)}>"
        for dtype in (number_type, "string")
    )
    needs_fallback = F.col("regular").isNull()
    parsed = (
        payloads.withColumn(
            "regular", extract_path_strict(text, path, typed_ddl, feed.value_key)
        )
        .withColumn(
            "document", F.when(needs_fallback, parse_document(quote_numbers(text)))
        )
        .withColumn("texts", extract_path(document, path, text_ddl))
    )
    return parsed, {
        "not_json": needs_fallback & ~is_object(document),
        "bad_shape": F.col("texts").isNull() & has_value(document, path),
    }


def _parse_hours(payloads: DataFrame, feed: Feed) -> tuple[DataFrame, ErrorConditions]:
    """Add a ``typed`` array holding each hour's timestamp and the feed's four measures."""
    measure_ddl = ", ".join(
        f"{key} struct<{feed.value_key} {{number}}>" for key in feed.columns
    )
    element_ddl = f"struct<time string, {measure_ddl}>"
    parsed, errors = _parse_array(
        payloads, feed, ".hours", element_ddl, HOURLY_MEASURE_TYPE
    )

    paths = {column: f"{key}.{feed.value_key}" for key, column in feed.columns.items()}
    raw_values = F.concat(*(f"texts.{path}" for path in paths.values()))
    num_hours = F.array_size("texts")
    parsed = parsed.withColumn(
        "numbers", _parse_decimals(raw_values, HOURLY_MEASURE_TYPE)
    )
    measures = {
        column: F.coalesce(
            f"regular.{path}", F.slice("numbers", i * num_hours + 1, num_hours)
        )
        for i, (column, path) in enumerate(paths.items())
    }
    times = F.coalesce("regular.time", "texts.time")
    parsed = parsed.withColumns(
        measures | {"meteo_time": F.transform(times, parse_wall_clock)}
    )

    errors |= _check_numbers(raw_values, F.col("numbers"))
    errors["bad_time"] = _count_non_null(F.col("meteo_time")) < _count_non_null(times)
    return parsed.withColumn("typed", F.arrays_zip("meteo_time", *measures)), errors


def _parse_layers(payloads: DataFrame) -> tuple[DataFrame, ErrorConditions]:
    """Add a ``typed`` array of means for the eight soil layers. Other layers are not validated."""
    path = ".properties.layers"
    depths_ddl = "array<struct<label string, values struct<mean {number}>>>"
    element_ddl = f"struct<name string, depths {depths_ddl}>"
    parsed, errors = _parse_array(payloads, SOIL, path, element_ddl, _UNSCALED_TYPE)

    typed_layers = _filter_soil_layers(F.col("regular"))
    text_layers = _filter_soil_layers(F.col("texts"))
    means = F.coalesce(
        F.transform(
            typed_layers, lambda layer: _extract_layer_means(layer, is_text=False)
        ),
        F.transform(
            text_layers, lambda layer: _extract_layer_means(layer, is_text=True)
        ),
    )
    parsed = parsed.withColumn("typed", F.flatten(means))

    # Non-array and missing depths both parse as null. Read them as strings to tell them apart.
    raw_layers = extract_path(
        F.col("document"), path, "array<struct<name string, depths string>>"
    )
    errors["bad_shape"] |= F.size(_filter_soil_layers(raw_layers)) > F.size(text_layers)
    errors |= _check_numbers(
        F.flatten(text_layers["depths"])["values"]["mean"], F.col("typed.value")
    )
    errors["out_of_range"] |= F.array_contains("typed.overflows", True)
    return parsed, errors


def _filter_soil_layers(layers: Column) -> Column:
    """Keep the layers that are listed in ``SOIL_MEASURES`` and have non-null depths."""
    return F.filter(
        layers,
        lambda layer: layer["name"].isin(SOIL_MEASURES) & layer["depths"].isNotNull(),
    )


def _extract_layer_means(layer: Column, is_text: bool) -> Column:
    """Return a layer's mean at each depth, scaled to conventional units, with an overflow flag."""
    factors = {name: 1 / Decimal(divisor) for name, divisor in SOIL_DIVISORS.items()}

    def extract_mean(depth: Column) -> Column:
        raw_mean = depth["values"]["mean"]
        unscaled = (
            parse_exact_decimal(raw_mean, _UNSCALED_TYPE) if is_text else raw_mean
        )
        scaled = unscaled * lookup_value(layer["name"], factors)
        value = scaled.try_cast(SOIL_MEASURE_TYPE)
        return F.struct(
            layer["name"].alias("layer"),
            depth["label"].alias("soil_depth"),
            value.alias("value"),
            (value.isNull() & scaled.isNotNull()).alias("overflows"),
        )

    return F.transform(layer["depths"], extract_mean)


def _parse_decimals(raw_values: Column, dtype: str) -> Column:
    return F.transform(raw_values, lambda text: parse_exact_decimal(text, dtype))


def _count_non_null(values: Column) -> Column:
    return F.array_size(F.array_compact(values))


def _check_numbers(raw_values: Column, parsed_values: Column) -> ErrorConditions:
    """Return error conditions for non-numeric and out-of-range values in the fallback parse."""
    return {
        "bad_number": F.exists(raw_values, lambda text: ~is_number(text)),
        "out_of_range": _count_non_null(raw_values) > _count_non_null(parsed_values),
    }
