"""Models trained on prepared trips."""
