"""Structured Streaming: import purchased list files as they arrive."""
