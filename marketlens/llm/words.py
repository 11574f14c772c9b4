"""Tokenization for the text classifiers. A token is a lowercased sequence of letters and digits."""

import re

WORD_PATTERN = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    """Return one lowercase token for each match of ``WORD_PATTERN``."""
    return " ".join(WORD_PATTERN.findall(text)).lower().split()
