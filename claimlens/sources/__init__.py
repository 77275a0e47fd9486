"""Sources and sinks: Parquet inputs with a schema check, CSV mart export and import."""

from claimlens.sources.tables import (
    REQUIRED_COLUMNS,
    MissingColumnsError,
    SourcePaths,
    Sources,
    check_sources,
    read_sources,
    require_columns,
    schema_report,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "SourcePaths",
    "Sources",
    "check_sources",
    "read_sources",
    "require_columns",
    "schema_report",
]
