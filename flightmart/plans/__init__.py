"""Core mart transformations as lazy, read-only DataFrame plans: cleaning and the five models."""
