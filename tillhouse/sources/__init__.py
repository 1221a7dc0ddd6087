"""Readers and writers for landed sources and warehouse tables."""
