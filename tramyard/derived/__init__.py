"""Derived tables that are kept up to date as new loads arrive."""
