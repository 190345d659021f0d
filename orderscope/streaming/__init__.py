"""Structured Streaming versions of the analyses that must follow the action logs live."""
