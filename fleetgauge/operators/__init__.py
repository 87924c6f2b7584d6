"""DataFrame transformations. Operators take column names as arguments and assume any key may be skewed."""
