"""Training for the six model families, and model bundles for scoring."""
