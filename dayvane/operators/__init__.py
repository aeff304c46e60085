"""DataFrame transformations for the load pipeline, and the skew-safe primitives they use."""
