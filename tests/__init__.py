"""Tests for the weirlake library."""
