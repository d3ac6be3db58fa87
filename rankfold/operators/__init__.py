"""DataFrame transformations for stock-by-month panels.

Missing values must be represented as null (the readers in :mod:`rankfold.sources` ensure this), and
grouping keys must be non-null.
"""
