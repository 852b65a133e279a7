"""Silver layer: one typed, deduplicated table and one quarantine table per raw extract."""
