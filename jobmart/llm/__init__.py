"""Preparation of language-model training data: filters, classifiers, de-duplication,
search, tokenization, chat formatting and packing. Nothing else in the library needs it."""
