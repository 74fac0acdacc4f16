"""DataFrame transformations and aggregations. They take DataFrames and write no persistent output."""
