"""Readers and writers for input tables, versioned datasets, exports and keyed state."""
