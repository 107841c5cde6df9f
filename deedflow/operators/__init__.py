"""DataFrame-to-DataFrame transformations for raw lines and sales."""
