"""DataFrame transformations that work with any vault model."""
