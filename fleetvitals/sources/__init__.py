"""Readers for the input tables, export files and log file catalogue."""
