"""DataFrame operators over the energy tables."""
