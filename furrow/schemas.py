"""Schema definitions for the source tables and the tables derived from them."""

from typing import NamedTuple

# Column name to Spark SQL type, in column order.
Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def get_primary_key(schema: Schema) -> str:
    """Return the primary key of a master table, which is its first column."""
    return next(iter(schema))


def drop_columns(schema: Schema, *names: str) -> Schema:
    """Return a copy of the schema without the given columns."""
    return {name: data_type for name, data_type in schema.items() if name not in names}


class CodeList(NamedTuple):
    """Column names and maximum entry name length for one lookup table."""

    id_column: str
    name_column: str
    name_length: int
    extra_columns: tuple[str, ...] = ()


# The eight small lookup tables that are combined into `code_lists`.
CODE_LIST_SPECS = {
    "agent_types": CodeList("agent_type_id", "agent_type_name", 50),
    "agro_organizations": CodeList(
        "agro_organization_id", "agro_organization_name", 100
    ),
    "agrotechnical_operation_groups": CodeList(
        "agrotechnical_operation_group_id", "agrotechnical_operation_group_name", 25
    ),
    "crops": CodeList("crop_id", "crop_name", 100),
    "measurement_units": CodeList("measurement_unit_id", "measurement_unit_label", 10),
    "production_types": CodeList("production_type_id", "production_type_name", 50),
    "seasons": CodeList("season_id", "season_label", 25, ("season",)),
    "varieties": CodeList("variety_id", "variety_name", 100, ("crop_id",)),
}

CODE_LISTS = {
    "entry_id": "bigint",
    "list_name": "string",
    "entry_name": "string",
    "crop_id": "bigint",
    "season": "smallint",
}

AGENTS = {"agent_id": "bigint", "agent_type_id": "bigint", "agent_name": "string"}

OPERATIONS = {
    "agrotechnical_operation_id": "bigint",
    "agrotechnical_operation_name": "string",
    "agrotechnical_operation_group_id": "bigint",
}

LOCATIONS = {
    "meteo_location_id": "bigint",
    "meteo_location_name": "string",
    "meteo_coordinates_wkt": "string",
    "meteo_coordinates": "string",
}

FIELDS = {
    "field_id": "bigint",
    "agro_organization_id": "bigint",
    "field_name": "string",
    "area_ha": "decimal(11,2)",
    "field_polygon_wkt": "string",
    "field_polygon": "string",
    "centroid_coordinates_wkt": "string",
    "centroid_coordinates": "string",
    "meteo_location_id": "bigint",
    "soil_grid_imported": "boolean",
}

TASKS = {
    "field_task_id": "bigint",
    "agrotechnical_operation_id": "bigint",
    "agro_organization_id": "bigint",
    "field_id": "bigint",
    "crop_id": "bigint",
    "variety_id": "bigint",
    "production_type_id": "bigint",
    "agent_id": "bigint",
    "season_id": "bigint",
    "due_date": "date",
    "measurement_unit_id": "bigint",
    "quantity_ha": "decimal(12,3)",
    "total_quantity": "decimal(12,3)",
    "created_on": "timestamp_ntz",
}

SOIL_PAYLOADS = {
    "field_id": "bigint",
    "soil_grid_data": "string",
    "created_on": "timestamp_ntz",
}

WEATHER_PAYLOADS = {
    "meteo_landing_id": "bigint",
    "meteo_location_id": "bigint",
    "meteo_data": "string",
    "created_on": "timestamp_ntz",
}

SOIL_CLIMATE_PAYLOADS = {
    "meteo_landing_id": "bigint",
    "meteo_location_id": "bigint",
    "agro_meteo_data": "string",
    "created_on": "timestamp_ntz",
}

RECORDED_REPLIES = {
    "response_id": "bigint",
    "feed": "string",
    "lon": "double",
    "lat": "double",
    "call_date": "date",
    "status": "int",
    "body": "string",
}

RECORDED_IMAGERY = {
    "response_id": "bigint",
    "field_id": "bigint",
    "date_from": "date",
    "date_to": "date",
    "status": "int",
    "body": "binary",
}

SCENE_CATALOGUE = {
    "sat_metadata_id": "bigint",
    "field_id": "bigint",
    "image_path": "string",
    "response_meta_path": "string",
    "created_on": "timestamp_ntz",
}

SCENE_FILES = {"path": "string", "content": "binary", "modified_on": "timestamp_ntz"}

SOURCE_TABLES = {
    "code_lists": CODE_LISTS,
    "agents": AGENTS,
    "agrotechnical_operations": OPERATIONS,
    "meteo_locations": LOCATIONS,
    "farm_fields": FIELDS,
    "field_tasks": TASKS,
    "soil_data": SOIL_PAYLOADS,
    "meteo_data": WEATHER_PAYLOADS,
    "agro_meteo_data": SOIL_CLIMATE_PAYLOADS,
    "api_responses": RECORDED_REPLIES,
    "imagery_responses": RECORDED_IMAGERY,
    "satellite_metadata": SCENE_CATALOGUE,
    "scene_files": SCENE_FILES,
}

HOURLY_MEASURE_TYPE = "decimal(18,6)"
SOIL_MEASURE_TYPE = "decimal(5,2)"

# Divisor per soil layer that converts the service's scaled values to conventional units.
SOIL_DIVISORS = {
    "bdod": 100,
    "clay": 10,
    "silt": 10,
    "sand": 10,
    "nitrogen": 100,
    "soc": 10,
    "phh2o": 10,
    "cec": 10,
}
SOIL_MEASURES = list(SOIL_DIVISORS)

SOIL_PROFILES = {
    "field_id": "bigint",
    "soil_depth": "string",
    **dict.fromkeys(SOIL_MEASURES, SOIL_MEASURE_TYPE),
    "created_on": "timestamp_ntz",
}

IMAGE_STATISTICS = {
    **{
        f"indices_{index}_{statistic}": "double"
        for index in ("ndvi", "savi", "wdrvi")
        for statistic in ("min", "max", "mean", "stdev")
    },
    "sample_count": "bigint",
    "no_data_count": "bigint",
}

FILE_MEASUREMENTS = {
    "path": "string",
    "interval_from": "timestamp_ntz",
    "interval_to": "timestamp_ntz",
    "is_image": "boolean",
    **IMAGE_STATISTICS,
}

SCENE_STATISTICS = {
    "sat_metadata_id": "bigint",
    "field_id": "bigint",
    "interval_from": "timestamp_ntz",
    "interval_to": "timestamp_ntz",
    **IMAGE_STATISTICS,
}

VEGETATION_INDICES = {
    "vegetation_index_id": "bigint",
    **SCENE_STATISTICS,
    "created_on": "timestamp_ntz",
}
