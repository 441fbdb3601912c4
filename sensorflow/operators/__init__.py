"""DataFrame -> DataFrame operators for keyed sensor events."""
