"""Models trained on the filings. Features are window expressions, and training runs on Spark."""
