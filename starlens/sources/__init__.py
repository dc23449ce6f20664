"""Reading and writing tables: files with declared schemas, catalog tables,
publishing with comments and recorded keys."""
