"""Tests for sources and stores."""
