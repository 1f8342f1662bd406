"""Tests for the clickweir library."""
