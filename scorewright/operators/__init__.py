"""DataFrame transformations for profiling, preparation and evaluation."""
