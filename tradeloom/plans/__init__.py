"""Scheduler entry points that run ordered, audited steps against a warehouse."""
