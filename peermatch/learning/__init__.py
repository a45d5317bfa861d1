"""Models trained on scores and hiring decisions as an alternative to manually configured rules."""
