"""Readers and writers for zone tables, buffers, exports, media files and scratch space."""
