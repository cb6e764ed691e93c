"""Operators that clean, order and pack text for language-model training."""
