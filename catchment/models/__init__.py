"""Fitted models: site revenue, demand, churn and customer segments."""
