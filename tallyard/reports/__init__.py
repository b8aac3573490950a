"""Exact reports on deliveries, rejects, spend, contracts and prices.

The report functions take cleaned tables with one row per business key.
"""
