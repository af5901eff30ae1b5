"""Operators for preparing large text corpora for language-model training.

Scoring (toxicity, quality, language model), removal (near duplicates, benchmark leaks, personal
data), text extraction from web pages, fingerprints, token encoding and shuffling into shards. Each
module is one operator over DataFrames; ``queries`` applies them to a folder of tables.
"""
