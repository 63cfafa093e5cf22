"""Tests for the jobs that write warehouse tables."""
