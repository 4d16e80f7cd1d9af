"""Reusable, skew-resistant DataFrame operators. None processes all rows of a hot key in a single task."""
