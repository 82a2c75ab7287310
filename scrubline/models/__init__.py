"""Lightweight models that predict values the cleaning rules cannot derive.

Model parameters are tables of exact counts and sums, fitted with aggregations and applied with joins. The models
therefore scale to high-cardinality features and produce deterministic scores on any cluster.
"""
