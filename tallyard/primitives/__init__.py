"""General-purpose DataFrame primitives that stay parallel under data skew."""
