"""Reports on punctuality, traffic, daily operations and the route network."""
