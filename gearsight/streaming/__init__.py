"""Incremental bronze, silver and gold layers, and streaming scoring.

Each layer is a Structured Streaming query with its own checkpoint. Runs
use the available-now trigger: a run takes everything new since its
checkpoint in bounded micro-batches and then stops, so the layers can be
drained one after the other and re-run whenever new files land.
"""
