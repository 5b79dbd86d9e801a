"""Preparation of text corpora for language-model training: cleaning,
de-duplication, classification, decontamination and mixing of documents."""
