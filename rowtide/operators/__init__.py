"""Reusable, source-agnostic DataFrame transformations."""
