"""Curves, corrections, blends and classifiers fitted to simulated and observed series."""
