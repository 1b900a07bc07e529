"""DataFrame-to-DataFrame operators. Monetary values are returned as exact decimals."""
