"""Dashboard metrics, aggregated on the cluster from the marts.

Rates and averages are unrounded, ignore nulls and are null when there are no values. Totals are 0
when there are no values.
"""
