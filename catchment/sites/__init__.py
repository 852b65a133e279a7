"""Spatial analysis of candidate sites relative to each other and to existing stores."""
