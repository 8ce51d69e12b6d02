"""Ingest, validate and repair CSV feed files."""
