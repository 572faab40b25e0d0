"""Jobs that load and query the pair table and build training sets from it."""
