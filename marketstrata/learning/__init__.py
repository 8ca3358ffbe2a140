"""Machine learning models trained on warehouse data. Each reports evaluation metrics on a holdout set."""
