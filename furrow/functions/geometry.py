"""Well-known text (WKT) point and polygon parsing, areas and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.documents import NUMBER_PATTERN

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111195.0

# The point format used in the farm records. Text after the closing parenthesis is ignored.
_POINT_PATTERN = r"\APOINT\s*\(\s*([-\d.]+)\s+([-\d.]+)\s*\)"

# Possessive quantifiers let boundaries of any length match without deep recursion.
_VERTEX_PATTERN = rf"\s*{NUMBER_PATTERN}\s+{NUMBER_PATTERN}\s*"
_RING_PATTERN = rf"\s*\({_VERTEX_PATTERN}(?:,{_VERTEX_PATTERN}){{3,}}+\)\s*"
_POLYGON_PATTERN = rf"\s*\({_RING_PATTERN}(?:,{_RING_PATTERN})*+\)\s*"
_BOUNDARY_PATTERN = rf"\A\s*(?:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON\s*\({_POLYGON_PATTERN}(?:,{_POLYGON_PATTERN})*+\)\s*)\z"

# A ring with its preceding delimiter: "(" marks an exterior ring and "," marks a hole.
_PREFIXED_RING_PATTERN = r"[(,]\s*\([^()]*\)"


def parse_point(wkt: Column) -> Column:
    """Parse ``POINT(lon lat)`` into a struct of ``lon`` and ``lat``; return null if invalid."""
    lon, lat = (
        F.regexp_extract(wkt, _POINT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return F.when(
        lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat"))
    )


def is_on_globe(point: Column) -> Column:
    """Return whether a point's longitude and latitude are within their valid ranges."""
    return point["lon"].between(-180, 180) & point["lat"].between(-90, 90)


def great_circle_km(a: Column, b: Column) -> Column:
    """Compute the haversine distance between two points in kilometres."""
    sin_half_dlon = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    sin_half_dlat = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    cos_lat_product = F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"]))
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def parse_rings(wkt: Column) -> Column:
    """Parse ``POLYGON`` or ``MULTIPOLYGON`` rings into structs of ``is_hole`` and ``corners``.

    Returns null unless the input is one complete 2D geometry with at least four points per ring.
    """

    def parse_vertex(text: Column) -> Column:
        coords = F.split(text, r"\s+").cast("array<double>")
        return F.struct(coords[0].alias("lon"), coords[1].alias("lat"))

    def parse_ring(text: Column) -> Column:
        pairs = F.regexp_extract_all(text, F.lit(r"[^\s(),]+\s+[^\s(),]+"), 0)
        vertices = F.transform(pairs, parse_vertex)
        return F.struct(
            text.startswith(",").alias("is_hole"), vertices.alias("corners")
        )

    ring_strings = F.regexp_extract_all(wkt, F.lit(_PREFIXED_RING_PATTERN), 0)
    return F.when(wkt.rlike(_BOUNDARY_PATTERN), F.transform(ring_strings, parse_ring))


def area_hectares(rings: Column) -> Column:
    """Compute the planar area of `parse_rings` output minus holes; null if a ring is not closed.

    Degrees are scaled to metres at the first vertex's latitude, which is adequate at field scale.
    """
    square_degrees = F.aggregate(
        rings,
        F.lit(0.0),
        lambda acc, ring: acc
        + F.when(ring["is_hole"], -1).otherwise(1) * _ring_area(ring["corners"]),
    )
    lon_scale = F.cos(F.radians(rings[0]["corners"][0]["lat"]))
    return square_degrees * F.abs(lon_scale) * (METRES_PER_DEGREE**2 / 10_000)


def bounding_box(rings: Column) -> Column:
    """Return the bounds of `parse_rings` output as a [west, south, east, north] array."""
    vertices = F.flatten(rings["corners"])
    bounds = [
        agg(vertices[axis])
        for agg in (F.array_min, F.array_max)
        for axis in ("lon", "lat")
    ]
    return F.when(rings.isNotNull(), F.array(*bounds))


def _ring_area(vertices: Column) -> Column:
    """Compute the shoelace area relative to the first vertex, to keep precision for small rings."""
    origin = vertices[0]

    def cross_product(a: Column, b: Column) -> Column:
        ax, ay, bx, by = (
            point[axis] - origin[axis] for point in (a, b) for axis in ("lon", "lat")
        )
        return ax * by - bx * ay

    num_edges = F.size(vertices) - 1
    terms = F.zip_with(
        F.slice(vertices, 1, num_edges), F.slice(vertices, 2, num_edges), cross_product
    )
    twice_signed_area = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return F.when(origin == F.element_at(vertices, -1), F.abs(twice_signed_area) / 2)
