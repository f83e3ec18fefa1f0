"""Analyses of the event log and of the stored history."""
