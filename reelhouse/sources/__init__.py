"""Readers for the catalog tables and partner CSV deliveries."""
