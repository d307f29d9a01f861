"""Structured Streaming entry points that resume from a checkpoint without losing or duplicating rows."""
