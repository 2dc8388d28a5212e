"""Models trained on the earlier months of a year and applied to the later ones."""
