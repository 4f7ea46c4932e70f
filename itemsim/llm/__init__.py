"""Operators that prepare text corpora for language-model training: quality
scoring and filtering, near-duplicate removal, tokenization, packing, archive
and record files, chat rendering, n-gram scoring and exact vector search."""
