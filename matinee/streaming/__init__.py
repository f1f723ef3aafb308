"""Structured Streaming consumers of the request, login, watch and snapshot streams."""
