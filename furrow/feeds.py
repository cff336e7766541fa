"""Request parameters and table mappings for the three API feeds."""

from dataclasses import dataclass, field

from furrow.schemas import HOURLY_MEASURE_TYPE, Schema


@dataclass(frozen=True)
class Feed:
    """Configuration for one API feed and its tables.

    Attributes:
        name: The feed's identifier in reports and auxiliary tables.
        table: The payload table in the source, landing and raw zones.
        payload: The column of that table that holds the JSON string.
        source_column: The column that identifies a payload's field or location.
        key: The deduplication key for payloads in the raw zone.
        typed_table: The table of parsed rows in the exploration and staging zones.
        endpoint: The request path, relative to the service's base URL.
        requested: The comma-separated measures to request, as named by the API.
        value_key: The statistic or data source that is read from each measure.
        columns: For an hourly feed, a mapping from JSON measure names to typed columns.
    """

    name: str
    table: str
    payload: str
    source_column: str
    key: tuple[str, ...]
    typed_table: str
    endpoint: str
    requested: str
    value_key: str
    columns: dict[str, str] = field(default_factory=dict, compare=False)

    @property
    def measures(self) -> list[str]:
        """The typed measure columns of an hourly feed."""
        return list(self.columns.values())

    @property
    def hourly_schema(self) -> Schema:
        """The schema of an hourly feed's readings."""
        return {
            "meteo_location_id": "bigint",
            **dict.fromkeys(self.measures, HOURLY_MEASURE_TYPE),
            "meteo_time": "timestamp_ntz",
            "created_on": "timestamp_ntz",
        }

    @property
    def ranked_schema(self) -> Schema:
        """The hourly schema plus landing id and payload position, to break arrival-time ties."""
        return self.hourly_schema | {"meteo_landing_id": "bigint", "hour_index": "int"}


SOIL = Feed(
    name="soil",
    table="soil_data",
    payload="soil_grid_data",
    source_column="field_id",
    key=("field_id",),
    typed_table="soil_data",
    endpoint="properties/query",
    requested="bdod,cec,clay,nitrogen,phh2o,sand,silt,soc",
    value_key="mean",
)

WEATHER = Feed(
    name="weather",
    table="meteo_data",
    payload="meteo_data",
    source_column="meteo_location_id",
    key=("meteo_landing_id", "meteo_location_id"),
    typed_table="hourly_meteo_data",
    endpoint="weather/point",
    requested="airTemperature,pressure,humidity,precipitation",
    value_key="sg",
    columns={
        "airTemperature": "air_temperature",
        "humidity": "humidity",
        "precipitation": "precipitation",
        "pressure": "pressure",
    },
)

SOIL_CLIMATE = Feed(
    name="soil_climate",
    table="agro_meteo_data",
    payload="agro_meteo_data",
    source_column="meteo_location_id",
    key=("meteo_landing_id", "meteo_location_id"),
    typed_table="hourly_agro_meteo_data",
    endpoint="bio/point",
    requested="soilMoisture,soilMoisture10cm,soilTemperature,soilTemperature10cm",
    value_key="sg",
    columns={
        "soilMoisture": "soil_moisture",
        "soilMoisture10cm": "soil_moisture_10cm",
        "soilTemperature": "soil_temperature",
        "soilTemperature10cm": "soil_temperature_10cm",
    },
)

HOURLY_FEEDS = (WEATHER, SOIL_CLIMATE)
FEEDS = (SOIL, *HOURLY_FEEDS)

# Default depth intervals for soil requests.
SOIL_DEPTHS = ("0-5cm", "0-15cm", "15-30cm")
