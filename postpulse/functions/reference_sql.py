"""DuckDB forms of the shared rules, for the reference SQL beside each plan.

The reference SQL states what a report returns in plain SQL over the same
Parquet tables (registered as views under their table names); the tests run
it with DuckDB and compare it with the Spark plan.
"""

# The posting-instant rule: the accepted prefix of ``date`` parsed with its
# offset ('Z' rewritten as '+00:00' for strptime), null when there is none.
INSTANT = (
    "try_strptime(regexp_replace(regexp_extract({col}, "
    "'^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}T\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}(Z|[+-]\\d{{2}}:\\d{{2}})', 0), "
    "'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')"
)

# The UTC calendar day and hour of an instant (TIMESTAMPTZ), whatever the zone setting.
UTC_DAY = "CAST(make_timestamp(epoch_us({col})) AS DATE)"
UTC_HOUR = "make_timestamp((epoch_us({col}) // 3600000000) * 3600000000)"

EMOJI = "'[\\x{1F1E0}-\\x{1F1FF}\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}]'"
MENTION = "'@[\\p{L}\\p{N}_]+'"
HASHTAG = "'#[\\p{L}\\p{N}_]+'"

# ``tweets`` with the posting instant and UTC day of every row.
DATED_TWEETS = (
    "dated AS (SELECT t.*, " + INSTANT.format(col="t.date") + " AS instant, "
    + UTC_DAY.format(col=INSTANT.format(col="t.date")) + " AS day FROM tweets t)"
)

# ``tweets`` reduced to the latest landed version of every post id.
CURRENT_TWEETS = (
    "cur AS (SELECT * FROM tweets QUALIFY row_number() OVER "
    "(PARTITION BY id ORDER BY landed_at DESC, archive DESC) = 1)"
)
