"""Jobs that maintain the block table and report on it."""
