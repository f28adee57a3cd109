"""Feature preparation, iterative training jobs, evaluation metrics and parallel model fitting."""
