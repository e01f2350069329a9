"""Ingest uploaded CSV files and exported workbook tabs into typed tables."""
