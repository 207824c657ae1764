"""Preparation of text corpora for model training: mixing, sharding, scanning, encoding and
de-duplicating documents. Nothing else in the library depends on this subpackage."""
