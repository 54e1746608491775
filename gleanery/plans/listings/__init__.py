"""Houses for sale by neighbourhood, with their coordinates and surroundings."""
