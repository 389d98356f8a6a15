"""Preparing text corpora for training: filtering, deduplication, decontamination, mixing and sharding."""
