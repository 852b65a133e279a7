"""Business reports on the silver and gold tables."""
