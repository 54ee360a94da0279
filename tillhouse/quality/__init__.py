"""Data quality checks: source-to-warehouse reconciliation and row-level validation."""
