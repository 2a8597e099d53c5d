"""Query plan building blocks that stay balanced under key skew."""
