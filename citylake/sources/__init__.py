"""Sources and sinks: landed tables, layer tables, source fallback and the report file."""

from citylake.sources.tables import (
    DEFAULT_FORMAT,
    SourceNotFound,
    open_table,
    landed_path,
    overwrite_table,
    published_version,
    read_landed,
    read_table,
    scan_first_available,
)

__all__ = [
    "DEFAULT_FORMAT",
    "SourceNotFound",
    "open_table",
    "landed_path",
    "overwrite_table",
    "published_version",
    "read_landed",
    "read_table",
    "scan_first_available",
]
