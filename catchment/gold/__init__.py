"""Gold-layer scoring marts: customers, counties, stores, sites, market gaps and competition."""
