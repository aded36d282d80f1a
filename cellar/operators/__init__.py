"""DataFrame operators: cleaning, deduplication, features, models, metrics."""
