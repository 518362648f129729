"""Preparation of training text: filters, de-duplication, encoding, packing, search."""
