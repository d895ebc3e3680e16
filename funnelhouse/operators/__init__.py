"""Generic, skew-resistant DataFrame operators. None shuffles all rows of a hot key to one task."""
