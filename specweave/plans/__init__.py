"""Composite jobs: the catalogue's extract, land, transform, stage and load plans."""
