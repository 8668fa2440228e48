"""The last-mile productivity table, its upstream transformations and related reports."""
