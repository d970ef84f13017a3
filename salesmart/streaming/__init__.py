"""Structured Streaming jobs over a landing folder of feed files: continuous cleaning
with cross-batch deduplication, a live monthly KPI rollup, and daily regional
revenue split into on-time and late sales."""
