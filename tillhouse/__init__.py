"""A Spark data warehouse for a disc-rental chain and its restaurants: ETL jobs, reports and data quality checks."""

__version__ = "0.1.0"
