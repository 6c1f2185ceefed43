"""Column expressions shared by every plan; all of them stay inside the JVM."""

from postpulse.functions.days import (
    day_in_zone,
    post_day,
    post_instant,
    utc_day,
    utc_hour,
)
from postpulse.functions.text import link_host, squash_spaces
from postpulse.functions.tokens import (
    EMOJI_PATTERN,
    HASHTAG_PATTERN,
    MENTION_PATTERN,
    emojis,
    handle_of,
    hashtags,
    mentions,
)

__all__ = [
    "EMOJI_PATTERN",
    "HASHTAG_PATTERN",
    "MENTION_PATTERN",
    "day_in_zone",
    "emojis",
    "handle_of",
    "hashtags",
    "link_host",
    "mentions",
    "post_day",
    "post_instant",
    "squash_spaces",
    "utc_day",
    "utc_hour",
]
