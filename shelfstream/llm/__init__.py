"""Operators that turn raw pages, documents and conversations into training data.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as empty, and empty input produces empty output.
- Ids may be null or duplicated. When selecting the smallest id, nulls sort last.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Intermediate tables are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""
