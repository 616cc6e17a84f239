"""Reports on the catalog, solver runs and stored positions."""
