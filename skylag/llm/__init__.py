"""Corpus preprocessing for language-model training: filter, deduplicate, score, encode and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, null ids are passed through, duplicate rows each produce
a result, extra columns are ignored regardless of name, and empty input produces empty output.
Texts are never truncated.
"""
