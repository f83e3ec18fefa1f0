"""Default arguments for the built-in jobs.

The dates are fixed rather than read from the system clock, so jobs that use the defaults are
deterministic for the same input tables. Scheduled runs pass their own dates.
"""

NOW = "2024-02-10 12:00"
WINDOW_START = "2024-01-15"
WINDOW_END = "2024-02-01"
COLLECTION_TIMES = (WINDOW_START, WINDOW_END, NOW)
TRAINING_CUTOFF = "2024-01-20"
