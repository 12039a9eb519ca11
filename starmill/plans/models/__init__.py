"""Models trained on the repository catalogue."""
