"""Models trained on solver runs and stored positions."""
