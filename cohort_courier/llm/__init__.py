"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenization.

Operators take a DataFrame with `doc_id` and `text`. Per-document operators add columns to it, replacing any
existing columns with the same names. Cross-document operators return a narrow table of results, and have a
companion function that applies the results to the documents. Nothing else in the library depends on this subpackage.
"""
