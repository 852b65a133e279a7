"""Tests for the catchment library."""
