"""Column expressions shared by every job (durations, station keys, labels)."""

from pedalflow.functions.columns import (
    OUTER_WHITESPACE,
    calendar_date,
    calendar_month,
    calendar_year,
    clock_hour,
    coordinate_text,
    is_blank_name,
    is_member,
    location_label,
    rider_type,
    station_key,
    straight_line_metres,
    trip_duration,
    trip_minutes,
    whole_minutes,
)

__all__ = [
    "OUTER_WHITESPACE",
    "calendar_date",
    "calendar_month",
    "calendar_year",
    "clock_hour",
    "coordinate_text",
    "is_blank_name",
    "is_member",
    "location_label",
    "rider_type",
    "station_key",
    "straight_line_metres",
    "trip_duration",
    "trip_minutes",
    "whole_minutes",
]
