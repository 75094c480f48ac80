"""Utilities for reading raw data with explicit schemas and writing tables."""
