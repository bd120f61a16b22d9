"""Severity modelling: encoding, models, cross-validation, the experiment and final model comparison."""
