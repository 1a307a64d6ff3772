"""Hashtag dictionary, post-tag bridge table and usage reports."""
