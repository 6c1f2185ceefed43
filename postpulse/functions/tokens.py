"""Emoji, mention and hashtag tokens found in post text.

All three are native ``regexp_extract_all`` calls, so extraction runs in
whole-stage code generation with no Python worker in the plan. Tokens come back
in the order they occur, repeats included; null text gives a null array, which
``explode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One emoji is one code point in one of these blocks: U+1F1E0-1F1FF (regional
# indicator letters, so a flag counts as two), U+1F300-1F5FF (symbols and
# pictographs, skin-tone modifiers included), U+1F600-1F64F (emoticons) and
# U+1F680-1F6FF (transport and map symbols). The middle two blocks are adjacent.
EMOJI_PATTERN = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"

# A mention is '@' and the longest run of Unicode letters, numbers and '_'.
# No boundary is needed before '@' ('bob@mail.example' gives '@mail'); case is
# kept; a combining mark ends the run. Java's \w is ASCII-only, hence \p{..}.
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"

# A hashtag is '#' and the longest run of Unicode letters, numbers and '_'.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def emojis(text: Column | str) -> Column:
    """Array of the emoji code points in ``text``, in order, repeats included."""
    return F.regexp_extract_all(_col(text), F.lit(EMOJI_PATTERN), 0)


def mentions(text: Column | str) -> Column:
    """Array of the ``@mentions`` in ``text``, with '@' and case kept."""
    return F.regexp_extract_all(_col(text), F.lit(MENTION_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Array of the ``#hashtags`` in ``text``, with '#' and case kept."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 0)


def handle_of(mention: Column | str) -> Column:
    """The account handle a mention names: '@' removed, lower-cased."""
    return F.lower(F.substring(_col(mention), 2, 1 << 30))
