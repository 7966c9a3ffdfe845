"""Streaming jobs that keep stored tables up to date, even when rows arrive out of order."""
