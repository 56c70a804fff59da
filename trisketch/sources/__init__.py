"""Readers for edge-list lines, item-stream lines and stored tables."""
