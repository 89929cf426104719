"""Training, tuning and scoring of classifiers.

Scanning a large table costs far more than the arithmetic on its rows, so every learner here
trains all candidates and folds of a search in the same Spark job.
"""
