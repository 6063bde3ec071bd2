"""DataFrame-in, DataFrame-out analyses of order lines and reviews."""
