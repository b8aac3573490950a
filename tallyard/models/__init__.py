"""Distributed statistical models for suppliers, deliveries and demand.

The model functions take cleaned tables with one row per business key.
"""
