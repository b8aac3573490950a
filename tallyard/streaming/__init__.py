"""Incrementally update staging, cleaned tables and marts as records arrive.

Late records are never dropped, and final results do not depend on arrival order, micro-batch
boundaries or restarts.
"""
