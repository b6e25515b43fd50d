"""Operators that prepare training text: identify, deduplicate, scan, mix, pack and format."""
