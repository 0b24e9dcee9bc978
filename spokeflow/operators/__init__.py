"""DataFrame -> DataFrame operators: staging, aggregation, ranking, quality checks."""
