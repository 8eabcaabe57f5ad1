"""Sinks for replaceable Parquet tables and the report files in each run's directory."""
