"""Pipeline stages of a study. Each takes DataFrames and writes its results to a workspace."""
