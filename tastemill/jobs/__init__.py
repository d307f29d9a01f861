"""Batch entry points: each takes a session, paths and settings, and writes its outputs."""
