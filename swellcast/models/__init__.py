"""Gradient-boosted tree models on MLlib: preprocessing, training, tuning and explainability."""
