"""Structured Streaming jobs: sales extracts, customer change files and running store totals."""
