"""DataFrame transformations, each of which processes all cities and days at once."""
