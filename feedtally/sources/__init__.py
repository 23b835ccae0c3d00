"""Readers for line tables, landed text deliveries and key/value archives."""
