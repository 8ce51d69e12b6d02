"""Reports and models for catalog items."""
