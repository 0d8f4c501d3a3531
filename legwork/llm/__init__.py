"""Corpus preprocessing for language-model training: filtering, deduplication, mixing and sequence packing.

Operators read `doc_id`, `text` and any columns listed in their docstrings. All other columns are
ignored, regardless of name. Reporting operators return their own schema, while filtering operators
preserve the input schema. Empty input gives empty output.
"""
