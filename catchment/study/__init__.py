"""The expansion study and its dashboard, which prioritize counties for growth."""
