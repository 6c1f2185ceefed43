"""Every plan with reference SQL returns exactly what the SQL returns, on the
regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from postpulse.plans import accounts, authors, changes, days, mentions, posts, tokens
from tests.compare import bag, duck, rows_of_duck, rows_of_spark

# (name, plan, reference SQL, whether row order is part of the result)
CASES = [
    ("parse_post_day", days.parse_post_day, days.PARSE_POST_DAY_SQL, False),
    ("daily_post_counts", days.daily_post_counts, days.DAILY_POST_COUNTS_SQL, False),
    ("daily_author_counts", days.daily_author_counts, days.DAILY_AUTHOR_COUNTS_SQL, False),
    ("daily_leaders", days.daily_leaders, days.DAILY_LEADERS_SQL, False),
    ("busiest_days", days.busiest_days, days.BUSIEST_DAYS_SQL, True),
    ("busiest_days_local_time", days.busiest_days_local_time, days.BUSIEST_DAYS_LOCAL_TIME_SQL, True),
    ("hourly_post_counts", days.hourly_post_counts, days.HOURLY_POST_COUNTS_SQL, False),
    ("language_share_by_day", days.language_share_by_day, days.LANGUAGE_SHARE_BY_DAY_SQL, False),
    ("client_share_by_day", days.client_share_by_day, days.CLIENT_SHARE_BY_DAY_SQL, False),
    ("late_arrivals", days.late_arrivals, days.LATE_ARRIVALS_SQL, False),
    ("emoji_counts", tokens.emoji_counts, tokens.EMOJI_COUNTS_SQL, False),
    ("top_emojis", tokens.top_emojis, tokens.TOP_EMOJIS_SQL, True),
    ("mention_counts", tokens.mention_counts, tokens.MENTION_COUNTS_SQL, False),
    ("top_mentions", tokens.top_mentions, tokens.TOP_MENTIONS_SQL, True),
    ("top_hashtags", tokens.top_hashtags, tokens.TOP_HASHTAGS_SQL, True),
    ("emoji_occurrences", tokens.emoji_occurrences, tokens.EMOJI_OCCURRENCES_SQL, False),
    ("mention_occurrences", tokens.mention_occurrences, tokens.MENTION_OCCURRENCES_SQL, False),
    ("top_emojis_per_day", tokens.top_emojis_per_day, tokens.TOP_EMOJIS_PER_DAY_SQL, False),
    ("top_mentions_per_day", tokens.top_mentions_per_day, tokens.TOP_MENTIONS_PER_DAY_SQL, False),
    ("emoji_pairs", tokens.emoji_pairs, tokens.EMOJI_PAIRS_SQL, False),
    ("emoji_counts_by_language", tokens.emoji_counts_by_language, tokens.EMOJI_COUNTS_BY_LANGUAGE_SQL, False),
    ("emoji_daily_spikes", tokens.emoji_daily_spikes, tokens.EMOJI_DAILY_SPIKES_SQL, False),
    ("dedupe_tweets", posts.dedupe_tweets, posts.DEDUPE_TWEETS_SQL, False),
    ("engagement_by_day", posts.engagement_by_day, posts.ENGAGEMENT_BY_DAY_SQL, False),
    ("most_liked_posts", posts.most_liked_posts, posts.MOST_LIKED_POSTS_SQL, True),
    ("link_domain_counts", posts.link_domain_counts, posts.LINK_DOMAIN_COUNTS_SQL, False),
    ("conversation_sizes", posts.conversation_sizes, posts.CONVERSATION_SIZES_SQL, False),
    ("repeated_texts", posts.repeated_texts, posts.REPEATED_TEXTS_SQL, False),
    ("latest_author_profiles", authors.latest_author_profiles, authors.LATEST_AUTHOR_PROFILES_SQL, False),
    ("username_history", authors.username_history, authors.USERNAME_HISTORY_SQL, False),
    ("most_active_authors", authors.most_active_authors, authors.MOST_ACTIVE_AUTHORS_SQL, True),
    ("new_authors_per_day", authors.new_authors_per_day, authors.NEW_AUTHORS_PER_DAY_SQL, False),
    ("author_activity_streaks", authors.author_activity_streaks, authors.AUTHOR_ACTIVITY_STREAKS_SQL, False),
    ("rolling_7day_active_authors", authors.rolling_7day_active_authors,
     authors.ROLLING_7DAY_ACTIVE_AUTHORS_SQL, False),
    ("posting_sessions", authors.posting_sessions, authors.POSTING_SESSIONS_SQL, False),
    ("mention_edges", mentions.mention_edges, mentions.MENTION_EDGES_SQL, False),
    ("mutual_mentions", mentions.mutual_mentions, mentions.MUTUAL_MENTIONS_SQL, False),
    ("mention_reconciliation", mentions.mention_reconciliation, mentions.MENTION_RECONCILIATION_SQL, False),
    ("influential_accounts", accounts.influential_accounts, accounts.INFLUENTIAL_ACCOUNTS_SQL, False),
    ("account_automation_signals", accounts.account_automation_signals, accounts.ACCOUNT_AUTOMATION_SIGNALS_SQL, False),
    ("apply_post_changes", changes.apply_post_changes, changes.APPLY_POST_CHANGES_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


# Reports over the current version of each post, where the odd tables hold
# rows equal in id, landed_at and archive but not in other fields: any of
# them is a right choice, so these are compared on the regular tables only
# and checked by properties on the odd ones (test_versions.py).
TIE_DEPENDENT = {"dedupe_tweets", "engagement_by_day", "conversation_sizes", "posting_sessions",
                 "account_automation_signals", "apply_post_changes"}


@pytest.mark.parametrize("name,plan,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_reference_sql(spark, tables_dir, name, plan, sql, ordered):
    if name in TIE_DEPENDENT and tables_dir.endswith("odd"):
        pytest.skip("version ties may go either way on the odd tables")
    got = rows_of_spark(plan(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), sql)
    assert len(got) > 0
    if ordered:
        assert got == want
    else:
        assert bag(got) == bag(want)
