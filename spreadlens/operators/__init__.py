"""DataFrame-to-DataFrame operators over ticks, responses and the market dimension."""
