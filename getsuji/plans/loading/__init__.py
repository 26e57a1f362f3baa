"""Ingest provider data into the raw table: extract, land as CSV, parse and load."""
