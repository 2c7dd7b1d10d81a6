"""Reusable DataFrame transformations, compatible with ``DataFrame.transform``."""
