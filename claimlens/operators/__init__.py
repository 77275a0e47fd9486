"""DataFrame operators: conformance, lookups, quality checks, marts, profiling and roll-ups."""
