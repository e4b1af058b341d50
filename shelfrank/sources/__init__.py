"""Input table readers and the table store for job output."""
