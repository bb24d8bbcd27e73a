"""Schemas and readers for the shop's source tables."""

from tillhouse.sources.reader import Sources, SourceSchemaError

__all__ = ["SourceSchemaError", "Sources"]
