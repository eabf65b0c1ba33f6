"""DataFrame-in, DataFrame-out operators for text statistics and ridge regression."""
