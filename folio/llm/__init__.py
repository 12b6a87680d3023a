"""Operators for preparing language-model training data: classifying, searching, scoring, matching, packing, storing."""
