"""Column expressions: parsing, wall-clock time, paths, map projection, grades and display text."""
