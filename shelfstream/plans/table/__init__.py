"""Read, write and maintain the document table."""
