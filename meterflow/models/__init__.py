"""Forecasting, classification and estimation models trained on meter readings."""
