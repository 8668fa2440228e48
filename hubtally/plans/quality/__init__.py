"""Data quality audits that detect source rows that would distort the reports."""
