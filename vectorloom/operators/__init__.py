"""Reusable DataFrame transformations, independent of the course domain and of table storage."""
