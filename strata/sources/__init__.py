"""Reading and writing tables: layer tables, databases and landing files."""
