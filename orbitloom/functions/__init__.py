"""Column expressions for names, timestamps, coordinates and the archive's text formats."""
