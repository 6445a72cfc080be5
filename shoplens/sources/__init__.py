"""Readers for the event sources and stored tables."""
