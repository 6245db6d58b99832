"""DataFrame-to-DataFrame operators of the price index and its tools."""
