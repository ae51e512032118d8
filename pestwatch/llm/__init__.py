"""Operators for preparing language-model training data: filtering, de-duplication, tokens and scoring."""
