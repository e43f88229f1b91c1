"""Tests for ``tallywell.streaming``."""
