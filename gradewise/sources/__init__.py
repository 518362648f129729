"""Readers and writers: input tables, spreadsheet folders, output locations."""

from gradewise.sources.tables import (
    RAW_TRANSCRIPT_SCHEMA,
    read_raw_transcripts,
    read_table,
)
from gradewise.sources.sinks import checkpoint_dir, output_path, write_table

__all__ = [
    "RAW_TRANSCRIPT_SCHEMA",
    "read_raw_transcripts",
    "read_table",
    "checkpoint_dir",
    "output_path",
    "write_table",
]
