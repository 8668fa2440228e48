"""Marketplace buyer, seller and visitor analytics."""
