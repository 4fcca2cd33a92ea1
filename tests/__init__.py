"""Library tests. All customers, IDs and deliberately invalid values are synthetic."""
