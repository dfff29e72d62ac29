"""Operators that turn raw documents into training data for language models.

Each module holds one operator: token packing, page text extraction, language
identification, benchmark decontamination, toxicity and quality scores, token
counts, sharding, near-duplicate groups, nearest neighbours, quality rules, hard
negatives and the divergence of sources. Every module
offers functions over any DataFrame, and one function of (spark, folder) that
applies the operator to the folder's whole table.
"""
