"""Sinks: payload builders plus thin writers for files, topics, key-value stores, search and JDBC."""
