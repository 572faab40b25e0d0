"""Training data selection: toxicity filtering, quality filtering and source mixing."""
