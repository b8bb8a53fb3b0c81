"""Readers that enforce the declared schemas of the shop's tables and document exports."""
