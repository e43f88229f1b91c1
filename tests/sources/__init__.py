"""Tests for ``tallywell.sources``."""
