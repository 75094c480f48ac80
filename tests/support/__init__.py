"""Shared test helpers for building input data and comparing results."""
