"""Corpus preparation for language-model training data: language identification,
scoring, deduplication, anonymisation, source mixing and tokenisation on Spark."""
