"""Readers for the raw deliveries and sinks for results."""
