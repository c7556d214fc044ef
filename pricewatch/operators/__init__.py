"""DataFrame operators of the price monitor."""
