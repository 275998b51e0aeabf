"""Corpus preparation for language-model training: near-duplicates, repeated
lines, quality, contamination, tokens, page text, toxicity, language-model
scores, secrets and web archives.

Every operator takes DataFrames, reads whole texts and runs as Spark jobs.
Nothing else in the library imports this subpackage.
"""
