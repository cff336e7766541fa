"""Per-pixel vegetation indices, computed in single precision with IEEE division."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Soil brightness correction of SAVI, and the weight of near-infrared in WDRVI.
SOIL_BRIGHTNESS = 0.5
INFRARED_WEIGHT = 0.1


def ndvi(red: Column, infrared: Column) -> Column:
    """Compute the normalised difference vegetation index."""
    return _ieee_divide(infrared - red, infrared + red)


def savi(red: Column, infrared: Column) -> Column:
    """Compute the soil-adjusted vegetation index."""
    gain = _float_literal(1 + SOIL_BRIGHTNESS)
    return _ieee_divide(
        (infrared - red) * gain, infrared + red + _float_literal(SOIL_BRIGHTNESS)
    )


def wdrvi(red: Column, infrared: Column) -> Column:
    """Compute the wide dynamic range vegetation index."""
    return ndvi(red, _float_literal(INFRARED_WEIGHT) * infrared)


INDICES = {"ndvi": ndvi, "savi": savi, "wdrvi": wdrvi}


def compute_band_index(
    index_name: str, red: np.ndarray, infrared: np.ndarray
) -> np.ndarray:
    """Compute one of the `INDICES` on float32 band arrays within a task, then cast to float64."""
    with np.errstate(all="ignore"):
        if index_name == "wdrvi":
            infrared = INFRARED_WEIGHT * infrared
        numerator, denominator = infrared - red, infrared + red
        if index_name == "savi":
            numerator, denominator = (
                numerator * (1 + SOIL_BRIGHTNESS),
                denominator + SOIL_BRIGHTNESS,
            )
        return (numerator / denominator).astype(np.float64)


def is_finite(value: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def _float_literal(constant: float) -> Column:
    return F.lit(constant).cast("float")


def _ieee_divide(numerator: Column, divisor: Column) -> Column:
    """Divide so that 0/0 is NaN and any other number over zero is infinite."""
    quotient = F.when(divisor == 0, numerator * float("inf")).otherwise(
        numerator / divisor
    )
    return quotient.cast("float")
