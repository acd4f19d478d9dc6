"""DataFrame transformations, one concern per module."""
