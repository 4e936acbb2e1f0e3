"""Analyses of the visitor log, using the typed rows from :mod:`linemill.sources.visits`.

Windows partitioned by visitor, visitee or building run on input pre-aggregated to one row per day,
month or minute of a day. Partition size is therefore bounded by the time range, regardless of how
many visits a key has.
"""
