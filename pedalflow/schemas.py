"""Column layouts of the raw trip files, the station seed and the unified trips."""

from __future__ import annotations

# Columns of an old-layout export (files before April 2020), in file order,
# after header normalisation.
OLD_LAYOUT_FIELDS = [
    "duration",
    "start_date",
    "end_date",
    "start_station_number",
    "start_station",
    "end_station_number",
    "end_station",
    "bike_number",
    "member_type",
]

# Columns of a new-layout export (files from April 2020), in file order.
NEW_LAYOUT_FIELDS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

# First month whose export uses the new layout, as YYYYMM.
NEW_LAYOUT_FROM_MONTH = 202004

# Lake types pinned at ingest: every id and station number stays text.
OLD_LAKE_TYPES = {
    "duration": "bigint",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "start_station_number": "string",
    "start_station": "string",
    "end_station_number": "string",
    "end_station": "string",
    "bike_number": "string",
    "member_type": "string",
}

NEW_LAKE_TYPES = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}

# The ten columns the staged new table keeps; station ids are left out.
STAGED_NEW_FIELDS = [
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "end_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

# The unified trip schema, in order. Both layouts are cleaned into it.
UNIFIED_TRIP_COLUMNS = [
    ("date", "date"),
    ("year", "bigint"),
    ("month", "bigint"),
    ("duration", "double"),
    ("start_time", "timestamp_ntz"),
    ("end_time", "timestamp_ntz"),
    ("start_hour", "bigint"),
    ("end_hour", "bigint"),
    ("start_station", "string"),
    ("end_station", "string"),
    ("member_casual", "string"),
    ("start_lng", "double"),
    ("start_lat", "double"),
    ("end_lng", "double"),
    ("end_lat", "double"),
    ("start_loc", "string"),
    ("end_loc", "string"),
]

UNIFIED_TRIP_NAMES = [name for name, _ in UNIFIED_TRIP_COLUMNS]

STATION_SEED_DDL = "station string, latitude double, longitude double"

# Columns of a file listing, as Spark's binaryFile source returns them.
LANDING_FILE_COLUMNS = ["path", "modification_time", "length", "content"]
