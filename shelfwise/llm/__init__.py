"""Preparing text for language-model training: scoring, extraction, de-duplication,
decontamination, token counts and packing of document tables, and web archives."""
