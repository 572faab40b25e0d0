"""Input table readers and storage for job outputs."""
