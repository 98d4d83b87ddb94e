"""Small NumPy helpers that Spark tasks apply to one image at a time."""
