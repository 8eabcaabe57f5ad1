"""Readers that load tables, CSV directories, GeoPackages, archives and run configurations into DataFrames."""
