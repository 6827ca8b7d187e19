"""Jobs that read inputs, run operators and write tables."""
