"""DataFrame-to-DataFrame transformations that maintain no persistent tables."""
