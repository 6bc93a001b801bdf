"""Typed sources: declared table schemas, schema-checked loading, command ingestion."""
