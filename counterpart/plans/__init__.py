"""End-to-end jobs that read inputs, run operators, write results and return a verdict."""
