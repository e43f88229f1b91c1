"""Models trained on full tables with Spark ML."""
