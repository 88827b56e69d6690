"""DataFrame transformations. They are independent of storage paths and never modify tables."""
