"""Operators for preparing training text: cleaning, de-duplication, mixing, formatting, encoding."""
