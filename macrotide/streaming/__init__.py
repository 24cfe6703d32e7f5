"""Structured Streaming jobs that incrementally update warehouse tables.

Late-arriving rows are always processed, so no job uses a watermark. Each job stores its checkpoint in the
warehouse and applies batches idempotently, so it can be stopped and restarted at any point.
"""
