"""Column expressions: cell parsing, JSON body shape, URL keys."""
