"""Texts as NumPy arrays, for the steps that run inside tasks."""
