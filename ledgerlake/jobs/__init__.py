"""Runnable jobs: each takes a Spark session and the folder of the landing
tables and returns the job's result as a DataFrame."""
