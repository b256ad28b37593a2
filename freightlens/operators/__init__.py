"""Row-level derivations, validation, change merging and analytics over the star."""
