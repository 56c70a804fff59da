"""Preparing text, vectors, pages and chats for training: filters, de-duplication, conversion, packing."""
