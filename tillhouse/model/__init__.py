"""Star schema transformations: staging, calendar, dimensions, customer classes, facts and aggregates."""
