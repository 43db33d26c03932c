"""DataFrame-in, DataFrame-out operators of the platform's data pipelines."""
