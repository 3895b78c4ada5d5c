"""DataFrame transformations that do not require a fitted model."""
