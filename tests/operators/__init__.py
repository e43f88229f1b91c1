"""Tests for ``tallywell.operators``."""
