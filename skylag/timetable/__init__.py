"""Analyses that depend on flight order and timing."""
