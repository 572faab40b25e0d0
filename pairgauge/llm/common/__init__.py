"""DataFrame and array helpers shared by the corpus operators."""
