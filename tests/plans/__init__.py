"""Tests of ``tallywell.plans``."""
