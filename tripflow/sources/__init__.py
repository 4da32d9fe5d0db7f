"""Readers and writers: tables, raw CSV feeds, reports and versioned tables."""

from tripflow.sources.tables import (
    TELEPORT_COLUMNS, PASSENGER_COLUMNS, read_table, teleports, passengers,
    teleport_lines, passenger_lines, passenger_id_map, country_pseudonyms,
)
from tripflow.sources.csv import (
    read_csv_by_header, parse_teleport_fields, parse_passenger_fields,
    read_teleports_csv, read_passengers_csv, landed_lines, read_landed_feed,
    TELEPORT_FIELDS, PASSENGER_FIELDS,
)
from tripflow.sources.reports import write_report, read_report_lines

__all__ = [
    "TELEPORT_COLUMNS", "PASSENGER_COLUMNS", "read_table", "teleports", "passengers",
    "teleport_lines", "passenger_lines", "passenger_id_map", "country_pseudonyms",
    "read_csv_by_header", "parse_teleport_fields", "parse_passenger_fields",
    "read_teleports_csv", "read_passengers_csv", "landed_lines", "read_landed_feed",
    "TELEPORT_FIELDS", "PASSENGER_FIELDS", "write_report", "read_report_lines",
    
]
