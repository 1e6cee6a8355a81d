"""Preparing text corpora for language-model training: cleaning, de-duplication, tokens.

Nothing outside this subpackage imports it.
"""
