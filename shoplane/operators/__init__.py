"""Reusable relational operators of the warehouse."""
