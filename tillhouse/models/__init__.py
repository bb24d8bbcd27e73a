"""Warehouse table definitions, written as pure DataFrame transformations."""
