"""Column functions for strict parsing, exact ratios and deterministic random values. All run in the JVM."""
