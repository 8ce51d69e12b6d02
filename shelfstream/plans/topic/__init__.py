"""Inspect and monitor the message log."""
