"""DataFrame transformations for the validation pipeline and their shared skew-safe helpers."""
