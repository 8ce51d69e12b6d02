"""Readers and writers: CSV folders, topics and keyed tables."""
