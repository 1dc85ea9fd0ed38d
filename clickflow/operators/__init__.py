"""Lazy DataFrame -> DataFrame operators: cleaning, sessions, metrics, quality."""
