"""Parquet tables written by the jobs: history, event log, quarantine and intermediate data."""
