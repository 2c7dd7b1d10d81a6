"""Reports on prepared trips."""
