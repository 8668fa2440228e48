"""I/O for source tables, output tables and temporary storage."""
