"""Fitting, saving and applying the forecast models."""
