"""Generic DataFrame transformations for labelled numeric tables."""
