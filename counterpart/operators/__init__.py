"""DataFrame transformations that align two tables and describe how they differ."""
