"""Spark reporting jobs for an online marketplace and its parcel fleet."""

__version__ = "0.1.0"
