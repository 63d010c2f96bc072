"""DataFrame-in, DataFrame-out operators over questions, stop words, terms and models."""
