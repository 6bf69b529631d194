"""The sales warehouse built from the generic operators: staging, cleaning,
the star schema, check suites, reports and re-export handling."""
