"""Preparation of text corpora for language-model training.

Operators over tables of documents, conversations and vectors: near-duplicate
detection, repetition rules, a quality classifier, nearest-neighbour search,
source mixing, language-model scoring, license scans, token files, edit-aware
token counts, two byte-level BPE encoders, repair of conversations and whitening
of vectors.  ``jobs`` applies them to a folder of tables.
"""
