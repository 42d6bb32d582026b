"""Reusable DataFrame transformations. None requires a batch, claim or plan to fit in a single task."""
