"""Restartable write jobs: extract, compact, load, refresh and the end-to-end pipeline."""
