"""Structured Streaming ingest of export files landing in an inbox."""

__all__ = [
]
