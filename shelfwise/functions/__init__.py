"""Reusable column expressions for text, reviews, listings and aggregations."""
