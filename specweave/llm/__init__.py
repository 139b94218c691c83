"""Preparation of training text: archives, near-duplicates, filters and packing.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to the tables of a folder with production settings.
"""
