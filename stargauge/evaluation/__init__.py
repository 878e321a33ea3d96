"""Model evaluation: tuning, error analysis, external runs and stored results."""
