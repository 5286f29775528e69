"""Inventory queries, written as DataFrame transformations that do not read or write tables."""
