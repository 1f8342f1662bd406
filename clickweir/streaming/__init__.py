"""Streaming support for the operators: watermarks, checkpoints, event ordering and job health."""
