"""Marketplace analytics: revenue, delivery performance and customer segments."""
