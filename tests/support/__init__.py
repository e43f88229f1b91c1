"""Test helpers and synthetic tables."""
