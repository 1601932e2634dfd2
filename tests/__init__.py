"""Tests for the reelscore package."""
