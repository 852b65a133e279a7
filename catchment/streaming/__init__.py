"""Structured Streaming jobs on the point-of-sale (POS) feed."""
