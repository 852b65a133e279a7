"""Data quality: checks on bronze and silver, load verification and repairs."""
