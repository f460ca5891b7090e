"""Models that are fitted to the logs or that infer hidden states from them."""
