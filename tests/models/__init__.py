"""Tests of ``tallywell.models``."""
