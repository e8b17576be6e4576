"""Preparation of text corpora for language-model training: web archives, language identification, benchmark
decontamination, tokenisation, secret, toxicity and licence scans, and three kinds of de-duplication."""
