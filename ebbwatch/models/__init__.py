"""Training, scoring, explanation and persistence for churn classifiers and survival models."""
