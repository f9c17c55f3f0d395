"""Imputation and anomaly detection models for staged data. Each model is saved, and scoring uses the saved copy."""
