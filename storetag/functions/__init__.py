"""Shared column expressions and distributed helpers."""
