"""Statistical models of volume, ranges and returns, fitted with Spark."""
