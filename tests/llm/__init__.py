"""Tests for the corpus operators. Tokenizers are read from the directory set in TOKENIZER_DIR."""
