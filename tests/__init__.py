"""Tests for starloom."""
