"""Declared source schemas, reading with schema checks, and warehouse storage."""
