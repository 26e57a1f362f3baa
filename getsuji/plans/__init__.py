"""Batch jobs. Most pair a DataFrame transformation with a query that runs it on a directory of input tables."""
