"""Structured Streaming jobs: word streams and a keyed event topic."""
