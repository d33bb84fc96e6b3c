"""Batch jobs. Each job is a function that takes a Spark session and a `Setup` and returns a DataFrame."""
