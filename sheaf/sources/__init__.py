"""Reading and writing: project tables, CSV, text, JSON and versioned snapshot tables."""

from sheaf.sources.files import (
    guard_output,
    read_csv,
    read_json,
    read_lines,
    read_numbered_lines,
    write_json,
    write_text,
)
from sheaf.sources.tables import read_table
