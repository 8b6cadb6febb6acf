"""Structured Streaming jobs: running word counts, payroll totals, staff upserts,
CSV-to-JSON conversion and hourly windows, each restartable from its checkpoint."""
