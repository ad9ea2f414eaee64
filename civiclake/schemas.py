"""Schemas for the input tables and the Bronze and Silver layers.

All timestamps are timezone-naive wall-clock times and are never converted between time zones.
"""

from collections.abc import Mapping

# The 39 fields of a source record with their Bronze types, in source order.
SOURCE_FIELDS = {
    "unique_key": "string",
    "created_date": "timestamp_ntz",
    "closed_date": "timestamp_ntz",
    "agency": "string",
    "agency_name": "string",
    "complaint_type": "string",
    "descriptor": "string",
    "location_type": "string",
    "incident_zip": "string",
    "incident_address": "string",
    "street_name": "string",
    "cross_street_1": "string",
    "cross_street_2": "string",
    "city": "string",
    "landmark": "string",
    "facility_type": "string",
    "status": "string",
    "due_date": "timestamp_ntz",
    "resolution_description": "string",
    "resolution_action_updated_date": "timestamp_ntz",
    "community_board": "string",
    "bbl": "string",
    "borough": "string",
    "x_coordinate_state_plane": "string",
    "y_coordinate_state_plane": "string",
    "open_data_channel_type": "string",
    "park_facility_name": "string",
    "park_borough": "string",
    "vehicle_type": "string",
    "taxi_company_borough": "string",
    "taxi_pick_up_location": "string",
    "bridge_highway_name": "string",
    "bridge_highway_direction": "string",
    "road_ramp": "string",
    "bridge_highway_segment": "string",
    "latitude": "double",
    "longitude": "double",
    "council_district": "bigint",
    "police_precinct": "bigint",
}
TYPED_FIELDS = [name for name, dtype in SOURCE_FIELDS.items() if dtype != "string"]
TIME_FIELDS = [
    name for name, dtype in SOURCE_FIELDS.items() if dtype == "timestamp_ntz"
]

# Sort keys that order the deliveries of a request, highest precedence first. A Bronze table has
# the ID columns of the loaders that wrote to it: a row ID, a page ID and record number, or a feed
# line ID. Page IDs are scoped to their origin, the table that the pages landed in.
DELIVERY_ORDER = (
    "loaded_at",
    "row_id",
    "page_origin",
    "page_id",
    "record_no",
    "line_id",
)

# Silver and the fact table are partitioned by the month in which a request was created.
MONTH_COLUMNS = ("created_year", "created_month")

BRONZE_SCHEMA = {"row_id": "bigint", **SOURCE_FIELDS, "loaded_at": "timestamp_ntz"}

SILVER_SCHEMA = {
    **SOURCE_FIELDS,
    "row_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "response_hours": "double",
    "created_year": "int",
    "created_month": "int",
    "created_day": "int",
    "created_hour": "int",
    "created_dow": "int",
    "is_weekend": "boolean",
    "is_after_hours": "boolean",
    "has_valid_geo": "boolean",
    "is_open_ticket": "boolean",
    "has_unknown_borough": "boolean",
    "has_null_complaint_type": "boolean",
    "has_negative_response_time": "boolean",
    "cleaned_at": "timestamp_ntz",
}

PAGES_SCHEMA = {
    "page_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "page_offset": "bigint",
    "body": "string",
}

FEED_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "payload": "string",
}

INPUT_TABLES = {
    "service_requests": BRONZE_SCHEMA,
    "request_batch": BRONZE_SCHEMA,
    "api_pages": PAGES_SCHEMA,
    "change_pages": PAGES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "type_aliases": {"raw_value": "string", "clean_value": "string"},
    "status_aliases": {"raw_value": "string", "clean_value": "string"},
    "category_rules": {
        "priority": "bigint",
        "match_text": "string",
        "complaint_category": "string",
    },
    "agency_groups": {"agency": "string", "agency_category": "string"},
    "quality_rules": {
        "rule_id": "bigint",
        "rule_kind": "string",
        "column_name": "string",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
        "mostly": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
