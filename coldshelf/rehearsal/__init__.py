"""Utilities for testing jobs before production: fault injection, an isolated database and stream replay.

No operator, source or job depends on this package.
"""
