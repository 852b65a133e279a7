"""Parity checks between this warehouse and the legacy warehouse it replaces."""
