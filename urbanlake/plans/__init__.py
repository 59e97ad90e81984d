"""Jobs and reports composed from the operators, one module per domain."""
