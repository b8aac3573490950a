"""Warehouse ETL jobs: load staging, clean it, and build and refresh the marts."""
