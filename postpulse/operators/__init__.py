"""Reusable DataFrame -> DataFrame operators that the plans compose."""

from postpulse.operators.counting import count_by, explode_tokens, token_tallies, top_k, top_k_per_group
from postpulse.operators.leaders import group_leaders
from postpulse.operators.versions import latest_versions

__all__ = [
    "count_by",
    "explode_tokens",
    "group_leaders",
    "latest_versions",
    "token_tallies",
    "top_k",
    "top_k_per_group",
]
