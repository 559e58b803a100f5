"""Trip transformations, data tests and metrics, as DataFrame-to-DataFrame functions."""
