"""DataFrame operators: dimension lookups, grouped scoring, exact top-1 ranking, sketches, graphs."""
