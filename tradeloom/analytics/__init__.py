"""Metrics for the trade, macro and monitoring dashboards."""
