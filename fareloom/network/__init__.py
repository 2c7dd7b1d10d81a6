"""Iterative graph algorithms on the network of trips between locations."""
