"""Diagnostic analyses that identify where, when and why simulations or gauges are in error."""
