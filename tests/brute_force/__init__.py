"""Brute-force reference implementations in plain Python, used to validate the Spark jobs.

This package does not import the library. Each function named after a job takes a ``Fleet`` and
returns that job's expected rows as dicts.
"""
