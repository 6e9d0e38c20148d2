"""End-to-end batch jobs that read the input tables and write reports and history."""
