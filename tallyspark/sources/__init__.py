"""Readers and writers: book corpora, posting-list text, weather lines and key/value text."""
