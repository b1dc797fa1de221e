"""Queries that expose the intermediate output of each ingest or flatten step, for debugging incorrect bars."""
