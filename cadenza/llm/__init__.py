"""Operators for preparing training text: similarity joins, search, scoring, mixing, sharding and archives."""
