"""Alternative matching strategies and views derived from the main job's matched pairs."""
