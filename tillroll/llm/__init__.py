"""Operators that turn raw pages, documents and dialogues into language-model training data."""
