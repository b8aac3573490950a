"""Supplier entity resolution, duplicate order detection and market basket analysis."""
