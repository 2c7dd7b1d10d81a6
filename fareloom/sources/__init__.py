"""I/O for trip files, the zone lookup table and crash-safe output directories."""
