"""Whole jobs: loads, refreshes and the runnable jobs that read a data folder."""
