"""Readers for raw deliveries and point-in-time views over them."""
