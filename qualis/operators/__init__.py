"""DataFrame-to-DataFrame operators: features, models, metrics, quality checks, run logs."""
