"""General-purpose statistics and model fitting, independent of the order schema."""
