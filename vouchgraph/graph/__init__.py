"""Traversals and other algorithms on the graph of users connected by payments."""
