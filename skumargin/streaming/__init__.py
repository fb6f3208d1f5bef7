"""Incremental jobs: keep tables current as new sheet exports land."""
