"""Regression, clustering, classification and forecasting models for flight delays."""
