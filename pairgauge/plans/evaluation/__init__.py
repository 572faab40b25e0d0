"""Jobs that evaluate the recorded predictions of match models."""
