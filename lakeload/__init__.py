"""lakeload: lakehouse ingestion, change capture and reconciliation on Spark DataFrames.

The package loads paged report extracts into day-partitioned tables, merges full
snapshots into current tables while archiving the old image of every replaced or
deleted row, records load statistics, and reconciles two tables down to the cell.
Everything is expressed as DataFrame operations so that Catalyst plans the work.
"""

from lakeload.specs import AUDIT_COLUMNS, RunContext, TableSpec

__all__ = ["AUDIT_COLUMNS", "RunContext", "TableSpec"]
