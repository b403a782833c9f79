"""Sources and sinks: Parquet tables, delivered trade lines, report text,
staging folders and file-system checks."""
