"""Jobs that train match models and apply them."""
