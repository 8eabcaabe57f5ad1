"""The validation plan and the jobs that run it from raw inputs to stored results."""
