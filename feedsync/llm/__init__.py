"""Preparation of text corpora for training language models: near-duplicate
removal, decontamination, scoring, mixing and sharding of document tables."""
