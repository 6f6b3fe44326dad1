"""Co-star lookups and replacement recommendations for requested actors."""
