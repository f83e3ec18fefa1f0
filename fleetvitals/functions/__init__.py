"""Column expression helpers for timestamps, XML and text."""
