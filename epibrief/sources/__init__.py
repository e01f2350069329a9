"""Data sources and sinks: feed definitions, CSV files, stored tables and the shared workspace directory."""
