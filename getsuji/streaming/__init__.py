"""Structured Streaming jobs that update tables incrementally as rows arrive.

Loads can arrive months late and must still be processed, so no job uses a watermark. Each `maintain_*` function
starts a streaming query; the `stream_*` functions run one over an input table until all available data is processed.
"""
