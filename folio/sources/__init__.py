"""Readers and writers: review tables, JSON Lines, stop-word lists."""
