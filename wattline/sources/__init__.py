"""Typed reads, database extracts and durable sinks for the energy tables."""
