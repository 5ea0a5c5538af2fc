"""Readers of the raw tables and landed feed responses."""
