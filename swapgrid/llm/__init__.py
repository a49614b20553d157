"""Operators that prepare text corpora for training language models.

Deduplication, quality rules, personal data, toxicity, licences, page
extraction, decontamination and source mixing, each over whole tables.
"""
