"""Batch jobs that write data: publishing stored rows, loading archives and exporting results."""
