"""Film casting data on Spark: ingestion, cleaning, a cast graph and graph-based recommendations."""
