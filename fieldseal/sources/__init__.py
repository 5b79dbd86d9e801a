"""Reading and writing tables: CSV folders, raw upload bodies, catalog tables."""
