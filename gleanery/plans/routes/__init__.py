"""School bus routes: proximity to homes and routing over the road network."""
