"""Readers and writers: Parquet tables, the CSV layouts and file listings."""

from tickmeter.sources.tables import load_table, read_if_any, write_table
from tickmeter.sources.csv_files import (read_by_header, read_legacy_trips, read_listing, read_price_files,
                                         read_raw_csv, read_sun_times, read_trips, read_trips_by_header, write_headerless_csv)
from tickmeter.sources.manifest import list_files

__all__ = [
    "load_table", "read_if_any", "write_table", "read_by_header", "read_raw_csv", "read_trips_by_header", "read_legacy_trips",
    "read_listing", "read_price_files", "read_sun_times", "read_trips", "write_headerless_csv",
    "list_files",
]
