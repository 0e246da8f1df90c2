"""Sources and sinks: Parquet tables, delimited text, and the shared work folder."""

from cytospark.sources.csv import (
    read_csv_by_position,
    read_experiments_csv,
    read_measurements_csv,
    read_points_csv,
    scan_text_lines,
    write_csv,
    write_sorted_tsv,
)
from cytospark.sources.tables import fresh_output_dir, read_table, shared_dir

__all__ = [
    "fresh_output_dir",
    "read_csv_by_position",
    "read_experiments_csv",
    "read_measurements_csv",
    "read_points_csv",
    "read_table",
    "scan_text_lines",
    "shared_dir",
    "write_csv",
    "write_sorted_tsv",
]
