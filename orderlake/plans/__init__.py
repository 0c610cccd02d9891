"""Runnable jobs: the batch ETL run, the daily load and one job per report."""
