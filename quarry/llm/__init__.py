"""Operators for preparing language-model training data: personal data,
vector search, decontamination, near duplicates, sharding, token files,
toxicity, web archives, chat formatting and sequence packing.

Nothing outside this subpackage imports it.
"""
