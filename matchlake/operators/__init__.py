"""DataFrame operators that stay exact and parallel on skewed keys."""
