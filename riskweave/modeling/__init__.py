"""Gradient-boosted default risk models, cross-validation and score calibration."""
