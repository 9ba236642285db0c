"""Tests for the tramyard package."""
