"""Readers and writers for landing tables, the staging area, the warehouse and SQL databases."""
