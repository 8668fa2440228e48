"""Parcel journey and station network analytics."""
