"""DataFrame operators: preparation, resolution, star schema, reports and checks."""
