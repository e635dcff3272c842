"""DataFrame transformations for validation, cleaning, merging, quality checks and reporting."""
