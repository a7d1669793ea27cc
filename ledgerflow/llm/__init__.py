"""Operators for preparing language-model training text.

Each module holds one operator of general use; ``queries`` applies them to the
tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
