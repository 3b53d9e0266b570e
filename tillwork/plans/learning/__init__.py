"""Machine learning jobs. Each predictive job is evaluated on a time-based holdout set."""
