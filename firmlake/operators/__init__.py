"""DataFrame transformations. Input and output locations are left to the caller."""
