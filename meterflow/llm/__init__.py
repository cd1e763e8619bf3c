"""Operators that turn raw text, pages, chats and embeddings into training data."""
