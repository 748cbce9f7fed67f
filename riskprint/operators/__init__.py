"""DataFrame transformations that do not depend on input row order or partitioning."""
