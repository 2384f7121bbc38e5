"""Clean taxi trip records, predict long trips, and monitor the predictions with Spark."""
