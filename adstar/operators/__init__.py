"""Reusable DataFrame operators: lookups, line identity, sessions, sliding counts,
connected components, sketches and table merges."""
