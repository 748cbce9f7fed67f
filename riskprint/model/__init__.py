"""Numerical code: the encoder's NumPy kernels, which Spark tasks apply per batch, and the optimisers."""
