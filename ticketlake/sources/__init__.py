"""Readers and writers of intake files and ticket tables."""
