"""Reports on accounts rather than handles: who is talked about, and who posts like a machine.

An account keeps its id when it changes its handle, and a handle can pass to
another account. Both reports therefore group by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import handle_of, mentions, post_instant, squash_spaces
from postpulse.functions.reference_sql import CURRENT_TWEETS, INSTANT, MENTION
from postpulse.plans.posts import current_posts
from postpulse.sources.tables import tweets


def _handle_uses(posts: DataFrame) -> DataFrame:
    """How often each handle was seen on an account, or mentioned, in each landing.

    Returns ``(handle, landed_at, user_id, n)``; mentions have a null ``user_id``. A much
    used handle has one row per landing and account here, however many posts name it.
    """
    def seen(account):
        return F.struct(F.lower(account["username"]).alias("handle"), account["id"].alias("user_id"))

    nobody = F.lit(None).cast("bigint").alias("user_id")
    none = F.array().cast("array<struct<handle:string,user_id:bigint>>")
    sightings = F.concat(F.array(seen(F.col("user"))), F.coalesce(F.transform("mentionedUsers", seen), none))
    known = F.filter(sightings, lambda s: s["handle"].isNotNull() & s["user_id"].isNotNull())
    named = F.transform(mentions("content"), lambda m: F.struct(handle_of(m).alias("handle"), nobody))
    uses = posts.select("landed_at", F.explode(F.concat(known, F.coalesce(named, none))).alias("use"))
    return uses.groupBy("use.handle", "landed_at", "use.user_id").agg(F.count("*").alias("n"))


def influential_accounts_of(posts: DataFrame) -> DataFrame:
    """Mentions per account: ``(user_id, username, handles, mentions)``.

    A mention goes to the account that was last seen with the handle when the
    post landed, or else to the first one seen with it later. Mentions of handles that no
    account was seen with share one row without an id.
    """
    uses = _handle_uses(posts)
    landings = uses.groupBy("handle", "landed_at").agg(
        F.min("user_id").alias("holder"), F.sum(F.when(F.col("user_id").isNull(), F.col("n"))).alias("mentions")
    )
    in_order = Window.partitionBy("handle").orderBy("landed_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    holder = F.coalesce(F.last("holder", True).over(so_far), F.first("holder", True).over(ever))
    credited = landings.select("handle", "mentions", holder.alias("user_id")).where("mentions > 0")
    per_handle = credited.groupBy("user_id", "handle").agg(F.sum("mentions").alias("mentions"))
    totals = per_handle.groupBy("user_id").agg(F.count("*").alias("handles"), F.sum("mentions").alias("mentions"))

    last_seen = uses.where("user_id IS NOT NULL").groupBy("user_id", "handle").agg(F.max("landed_at").alias("at"))
    newest = F.min(F.struct(-F.unix_micros("at"), "handle"))["handle"]
    names = last_seen.groupBy("user_id").agg(newest.alias("username"))
    return totals.join(names, "user_id", "left").select("user_id", "username", "handles", "mentions")


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return influential_accounts_of(tweets(spark, data_dir))


def account_automation_signals_of(posts: DataFrame) -> DataFrame:
    """Per account: ``(user_id, posts, repeated_posts, busiest_minute, active_hours)``.

    Automated accounts repeat their texts, post many times within one minute and are active
    at all hours of the day. Each post counts once, in its current version. Its text
    and its minute are counted in the same shuffle, so a very busy account is spread over many tasks.
    """
    narrow = posts.select("id", "content", "date", F.col("user.id").alias("user_id"), "landed_at", "archive")
    current = current_posts(narrow).where(F.col("user_id").isNotNull())
    text = squash_spaces(F.col("content"))
    keyed = current.select(
        "user_id",
        F.when(text != "", F.sha2(text, 256)).alias("text"),
        F.floor(F.unix_seconds(post_instant("date")) / 60).alias("minute"),
    )
    by_text = F.struct(F.lit(True).alias("is_text"), "text", F.lit(None).cast("bigint").alias("minute"))
    by_minute = F.struct(F.lit(False).alias("is_text"), F.lit(None).cast("string").alias("text"), "minute")
    cells = keyed.select("user_id", F.explode(F.array(by_text, by_minute)).alias("cell")).select("user_id", "cell.*")
    counts = cells.groupBy("user_id", "is_text", "text", "minute").agg(F.count("*").alias("n"))
    repeated = F.col("text").isNotNull() & (F.col("n") > 1)
    hour = F.pmod(F.floor(F.col("minute") / 60), F.lit(24)).cast("int")
    hours = F.bit_or(F.when(F.col("minute").isNotNull(), F.call_function("shiftleft", F.lit(1), hour)))

    def or_none(count):
        return F.coalesce(count, F.lit(0)).cast("bigint")

    return counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("is_text"), F.col("n"))).alias("posts"),
        or_none(F.sum(F.when(repeated, F.col("n")))).alias("repeated_posts"),
        or_none(F.max(F.when(F.col("minute").isNotNull(), F.col("n")))).alias("busiest_minute"),
        or_none(F.bit_count(hours)).alias("active_hours"),
    )


def account_automation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_automation_signals_of(tweets(spark, data_dir))


# -- reference SQL --------------------------------------------------------------

INFLUENTIAL_ACCOUNTS_SQL = (
    'WITH listed AS (SELECT "user".id AS id, "user".username AS name, landed_at FROM tweets UNION ALL '
    "SELECT m.id, m.username, landed_at FROM (SELECT unnest(mentionedUsers) AS m, landed_at FROM tweets)), "
    "seen AS (SELECT id, lower(name) AS handle, landed_at FROM listed WHERE id IS NOT NULL AND name IS NOT NULL), "
    "held AS (SELECT handle, landed_at, min(id) AS id FROM seen GROUP BY ALL), "
    "first_held AS (SELECT handle, arg_min(id, landed_at) AS id FROM held GROUP BY 1), "
    "named AS (SELECT lower(substr(unnest(regexp_extract_all(content, " + MENTION + ")), 2)) AS handle, landed_at FROM tweets), "
    "credited AS (SELECT n.handle, coalesce(h.id, f.id) AS id FROM named n ASOF LEFT JOIN held h "
    "ON n.handle = h.handle AND n.landed_at >= h.landed_at LEFT JOIN first_held f ON n.handle = f.handle), "
    "names AS (SELECT id, handle FROM seen QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, handle) = 1) "
    "SELECT c.id AS user_id, any_value(n.handle) AS username, count(DISTINCT c.handle) AS handles, count(*) AS mentions "
    "FROM credited c LEFT JOIN names n ON c.id = n.id GROUP BY c.id"
)

ACCOUNT_AUTOMATION_SIGNALS_SQL = (
    "WITH " + CURRENT_TWEETS + ', p AS (SELECT "user".id AS user_id, regexp_replace(regexp_replace(content, '
    "'[\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS text, "
    "epoch_us(" + INSTANT.format(col="date") + ') // 60000000 AS minute FROM cur WHERE "user".id IS NOT NULL), '
    "t AS (SELECT *, count(*) OVER (PARTITION BY user_id, text) AS same_text, "
    "count(*) OVER (PARTITION BY user_id, minute) AS same_minute FROM p) "
    "SELECT user_id, count(*) AS posts, count(*) FILTER (text <> '' AND same_text > 1) AS repeated_posts, "
    "coalesce(max(same_minute) FILTER (minute IS NOT NULL), 0) AS busiest_minute, "
    "count(DISTINCT minute // 60 % 24) AS active_hours FROM t GROUP BY 1"
)
