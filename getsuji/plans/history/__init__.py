"""Revision history across loads, and incrementally updated tables."""
