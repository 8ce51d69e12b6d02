"""Product catalog schemas, CSV records, JSON documents and items."""
