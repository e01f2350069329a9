"""Jobs that build and publish the daily brief's tables and time series."""
