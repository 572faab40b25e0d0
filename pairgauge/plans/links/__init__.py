"""Jobs that generate candidate pairs, link deeds and audit the links."""
