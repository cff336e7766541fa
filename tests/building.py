"""Builders for small test inputs. All records, payloads and images are synthetic."""

import json
import struct
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.schemas import SOURCE_TABLES, Schema, to_ddl

parse_ts = datetime.fromisoformat


def make_arrow_table(schema: Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. Dates, timestamps and decimals may be strings."""

    def cast_value(value, data_type: str):
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and data_type in ("timestamp_ntz", "date"):
            return parse_ts(value).date() if data_type == "date" else parse_ts(value)
        return value

    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    typed_records = [
        {name: cast_value(row.get(name), schema[name]) for name in schema}
        for row in records
    ]
    return pa.Table.from_pylist(
        typed_records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark: SparkSession, schema: Schema | str, rows) -> DataFrame:
    """Build a DataFrame with an explicit schema or the schema of a named source table."""
    schema = SOURCE_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(folder: Path, **tables) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def hour(time, **measures) -> dict:
    """Build a single record for an hourly payload."""
    timestamp = time.isoformat() + "+00:00" if isinstance(time, datetime) else time
    return {
        "time": timestamp,
        **{key: {"sg": value} for key, value in measures.items()},
    }


def make_hourly_payload(*hours: dict) -> str:
    """Build a JSON payload from hourly records."""
    return json.dumps({"hours": hours, "meta": {"cost": 1}})


def make_temperature_payload(start: str, *values) -> str:
    """Build a weather payload with one air temperature per hour, beginning at ``start``."""
    times = (parse_ts(start) + timedelta(hours=offset) for offset in range(len(values)))
    return make_hourly_payload(
        *(hour(time, airTemperature=value) for time, value in zip(times, values))
    )


def make_soil_payload(**layers: list[tuple]) -> str:
    """Build a soil payload from each layer's (depth label, mean) pairs."""
    layer_records = [
        {
            "name": name,
            "depths": [
                {"label": label, "values": {"mean": mean}} for label, mean in depths
            ],
        }
        for name, depths in layers.items()
    ]
    return json.dumps({"type": "Feature", "properties": {"layers": layer_records}})


def make_sidecar(
    start: str = "2025-03-03T00:00:00Z", end: str = "2025-03-09T23:59:59Z"
) -> bytes:
    """Build a scene's JSON sidecar for the given time range."""
    data = [{"dataFilter": {"timeRange": {"from": start, "to": end}}}]
    return json.dumps(
        {"request": {"payload": {"input": {"data": data}}}}, indent=1
    ).encode()


def tiff(
    bands, dtype="f4", byte_order="<", planar=False, strip_rows=None, compression=1
) -> bytes:
    """Encode a (bands, height, width) array as a strip-based TIFF with its IFD at the end."""
    raster = np.asarray(bands, byte_order + dtype)
    band_count, height, width = raster.shape
    strip_rows = strip_rows or height
    planes = raster if planar else [raster.transpose(1, 2, 0)]
    start_rows = range(0, height, strip_rows)
    strips = [
        plane[start : start + strip_rows].tobytes()
        for plane in planes
        for start in start_rows
    ]
    strip_sizes = [len(strip) for strip in strips]
    tags = {
        256: ("I", [width]),
        257: ("I", [height]),
        258: ("H", [raster.itemsize * 8] * band_count),
        259: ("H", [compression]),
        273: ("I", [8 + sum(strip_sizes[:index]) for index in range(len(strip_sizes))]),
        277: ("H", [band_count]),
        278: ("I", [strip_rows]),
        279: ("I", strip_sizes),
        284: ("H", [2 if planar else 1]),
        339: ("H", [3 if dtype[0] == "f" else 1] * band_count),
    }
    body = b"".join(strips)
    ifd = struct.pack(byte_order + "H", len(tags))
    for tag, (format_char, values) in tags.items():
        field = struct.pack(f"{byte_order}{len(values)}{format_char}", *values)
        if len(field) > 4:
            body, field = body + field, struct.pack(byte_order + "I", 8 + len(body))
        ifd += struct.pack(
            byte_order + "HHI", tag, 3 if format_char == "H" else 4, len(values)
        )
        ifd += field.ljust(4, b"\0")
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        byte_order + "HI", 42, 8 + len(body)
    )
    return header + body + ifd + bytes(4)


def image(*pixels: tuple[float, float]) -> bytes:
    """Build a single-row TIFF from (red, near-infrared) pairs."""
    return tiff(np.array(pixels).T[:, None, :])


def make_ndvi_image(ndvi) -> bytes:
    """Build a TIFF whose pixels approximate the given NDVI values."""
    ndvi = np.asarray(ndvi, float)
    return tiff([1 - ndvi, 1 + ndvi])
