"""Storage for job output, state and intermediate data."""
