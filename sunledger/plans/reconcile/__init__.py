"""Reconciliation of weather history with forecasts."""
