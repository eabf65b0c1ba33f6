"""Jobs on large text corpora for language-model training data."""
