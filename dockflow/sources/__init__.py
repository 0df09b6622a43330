"""Readers and writers for the station list, trip log, status feed and rider requests."""

from dockflow.sources.tables import read_table
from dockflow.sources.csv import (
    NULL_TOKENS,
    read_stations,
    read_trips,
    strip_headers,
    write_csv,
)

__all__ = ["NULL_TOKENS", "read_stations", "read_table", "read_trips", "strip_headers", "write_csv"]
