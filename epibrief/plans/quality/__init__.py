"""Data quality audits for the feeds that the brief is built from."""
