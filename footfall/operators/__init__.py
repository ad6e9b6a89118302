"""Reusable DataFrame transformations that distribute skewed keys and long series across tasks."""
