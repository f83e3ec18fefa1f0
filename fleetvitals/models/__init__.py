"""Models trained on fleet history and error messages."""
