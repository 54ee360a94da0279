"""Late-return and churn prediction models, trained with Spark MLlib on all data available before a cutoff."""
