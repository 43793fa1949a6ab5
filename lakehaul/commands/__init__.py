"""Entry points that operate on live sources, object stores and persisted state."""
