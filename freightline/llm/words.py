"""Words that no token of the byte-level vocabularies crosses.

A token carries at most one leading space, so a text can be cut at every space that is
followed by a character other than white space, and each piece can be encoded on its own.
The pieces repeat far more often than texts do, which makes them worth encoding once.
"""

from __future__ import annotations

import re

# A space that leads no word: more white space or the end of the text follows it.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
_WORD_SPACE = re.compile(r" (?=\S)")


def words_of(text: str) -> list[str]:
    """The text's words without the space before each; the first has no such space.

    The first word carries a leading space as its mark, which no other word can have.
    ``spelled`` turns a word back into the characters it stands for.
    """
    words = _WORD_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
    words[0] = " " + words[0]
    return words


def spelled(word: str) -> str:
    """The characters of the text that a word from ``words_of`` stands for."""
    return word[1:] if word.startswith(" ") else " " + word
