"""Readers for the signal, outcome and message tables, and writers for results."""
