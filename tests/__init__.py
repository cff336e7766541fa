"""Tests for the furrow package."""
