"""Jobs that build and publish entire warehouse layers."""
