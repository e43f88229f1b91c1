"""Tests for ``tallywell.functions``."""
