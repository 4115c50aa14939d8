"""Compression-based language identification: predict the language whose model compresses the text best."""
