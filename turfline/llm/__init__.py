"""Preparation of text corpora for language-model training: encoding, sharding, deduplication,
chat formatting, toxicity, packing and quality rules, each as a Spark job."""
