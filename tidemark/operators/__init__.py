"""DataFrame operators: ordinals and batches, keyed merges, validation and watermarks."""
