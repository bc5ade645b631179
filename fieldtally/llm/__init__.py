"""Jobs that prepare text, vectors and links for training language models."""
