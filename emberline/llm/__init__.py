"""Operators that turn a web crawl into training data for language models. See README.md in this folder."""
