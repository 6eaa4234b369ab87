"""Domain-agnostic DataFrame primitives that are resilient to key skew."""
