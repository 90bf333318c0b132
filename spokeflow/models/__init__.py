"""Deterministic models of trips and stations."""
