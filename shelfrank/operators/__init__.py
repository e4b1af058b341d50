"""Reusable DataFrame transformations that the recommenders are built from."""
