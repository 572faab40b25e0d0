"""Jobs that profile the characteristics of the pair table."""
