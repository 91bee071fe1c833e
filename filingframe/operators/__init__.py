"""DataFrame operators over the filing tables."""
