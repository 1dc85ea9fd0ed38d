"""Whole jobs: batch run, loads into the fact table, file ingest and backfill."""
