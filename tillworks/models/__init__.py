"""Dimension, fact and mart models, implemented as DataFrame transformations.

Models perform no I/O. Invalid rows are retained so that data quality checks can report them:
unmatched foreign keys produce nulls, and negative durations are kept. Strings are compared exactly.
A dollar column ``x`` usually has a matching ``x_cents`` column, which downstream tables aggregate.
"""
