"""Column expressions for text, numbers, CSV and JSON, implemented without Python UDFs."""
