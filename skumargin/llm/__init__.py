"""Operators that prepare a text corpus for language-model training, each a Spark job over whole tables."""
