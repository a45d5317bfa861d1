"""Structured Streaming jobs that keep tables up to date and can be safely restarted at any point."""
