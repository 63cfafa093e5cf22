"""Tests for the table operators."""
