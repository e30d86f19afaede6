"""Readers, payload parsers, the bar history store and the output sinks."""
