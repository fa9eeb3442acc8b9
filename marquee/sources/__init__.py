"""Readers for the input tables and the landing folder's CSV deliveries."""
