"""End-to-end batch jobs, from delivered files to stored tables."""
