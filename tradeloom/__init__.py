"""Foreign-trade and macro-indicator analytics on Apache Spark."""
