"""Operators for preparing language-model training data: scoring, mixing, near-duplicates,
tokenization, language and toxicity classifiers, quality rules, chat formatting and record files."""
