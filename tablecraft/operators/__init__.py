"""DataFrame-to-DataFrame transformations that implement the core logic without writing tables."""
