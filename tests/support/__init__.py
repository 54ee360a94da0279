"""Helpers for building source tables and comparing results."""
