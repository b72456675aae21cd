"""Reusable DataFrame query patterns that stay parallel under key skew."""
