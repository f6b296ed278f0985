"""Graph traversals, sketches and machine learning models over warehouse data."""
