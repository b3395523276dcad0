"""The dashboard's twenty reports. Each takes a stored or live star schema and its parameter values.

A business's *rating* is the weighted mean of its elite reviews' stars from the fact table, at storage
precision. Its *declared* stars and review count come from the listing itself. Sorted reports treat null
as the largest value: nulls last when ascending and nulls first when descending.
"""
