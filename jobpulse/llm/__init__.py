"""Operators for preparing text corpora: quality rules, source mixing,
near-duplicate groups, language identification, web archives, language-model
scores, sequence packing, nearest neighbours, personal data and licences.

Each module holds one operator over DataFrames; ``queries`` applies them to
whole tables in a folder of Parquet tables."""
