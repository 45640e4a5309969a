"""Change feed of the comment table: the state of every key at a version,
and what changed between two versions.

Feed rows are ``insert``, ``update_preimage``, ``update_postimage`` and
``delete`` with a commit version.  The state of a key at version ``v`` is
its latest change at or before ``v`` (pre-images ignored, repeated rows
once, arrival order irrelevant); the key exists unless that change is a
delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_RANK = {"insert": 0, "update_postimage": 1, "delete": 2}


def change_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that set a key's state, with an ordering struct: version,
    then change kind, then values (a total order, so repeats and ties
    resolve the same way in any batch split)."""
    rank = F.coalesce(*[F.when(F.col("_change_type") == k, F.lit(v)) for k, v in CHANGE_RANK.items()])
    return (feed.where(F.col("response_id").isNotNull()
                       & F.col("_change_type").isin(list(CHANGE_RANK)))
            .select("response_id", "question_label", "question_response",
                    F.col("_commit_version").alias("version"),
                    (F.col("_change_type") == "delete").alias("deleted"),
                    rank.alias("rank")))


def state_record() -> Column:
    return F.struct("version", "rank", "question_label", "question_response", "deleted")


def latest_state(changes: DataFrame) -> DataFrame:
    """Latest change per key (``changes`` as :func:`change_rows` gives)."""
    rec = state_record()
    return (changes.groupBy("response_id")
            .agg(F.max_by(rec, rec).alias("_s"))
            .select("response_id", "_s.*"))


def snapshot_changes(feed: DataFrame, v_old: int, v_new: int) -> DataFrame:
    """Keys inserted, updated or deleted between two versions; label and
    text as at ``v_new`` (null for deletes).  One aggregation computes both
    states."""
    if not v_old < v_new:
        raise ValueError("v_old must be lower than v_new")
    c = change_rows(feed)
    rec = state_record()
    g = c.groupBy("response_id").agg(
        F.max_by(rec, F.when(F.col("version") <= v_old, rec)).alias("o"),
        F.max_by(rec, F.when(F.col("version") <= v_new, rec)).alias("n"))
    old_exists = F.coalesce(~F.col("o.deleted"), F.lit(False))
    new_exists = F.coalesce(~F.col("n.deleted"), F.lit(False))
    differs = (~F.col("o.question_label").eqNullSafe(F.col("n.question_label"))
               | ~F.col("o.question_response").eqNullSafe(F.col("n.question_response")))
    change = (F.when(~old_exists & new_exists, F.lit("insert"))
              .when(old_exists & ~new_exists, F.lit("delete"))
              .when(old_exists & new_exists & differs, F.lit("update")))
    out = g.select("response_id", change.alias("change_type"),
                   F.when(new_exists, F.col("n.question_label")).alias("question_label"),
                   F.when(new_exists, F.col("n.question_response")).alias("question_response"))
    return out.where(F.col("change_type").isNotNull())


# Reference SQL (DuckDB): key states at a version and the changes between
# two versions (defaults 100000 and 200000).
def state_at_sql(version_bound: str) -> str:
    return """
SELECT * FROM (
  SELECT response_id, question_label, question_response, _commit_version AS version,
    _change_type = 'delete' AS deleted,
    row_number() OVER (PARTITION BY response_id ORDER BY _commit_version DESC,
      CASE _change_type WHEN 'insert' THEN 0 WHEN 'update_postimage' THEN 1 ELSE 2 END DESC,
      question_label DESC NULLS LAST, question_response DESC NULLS LAST) AS r
  FROM comment_feed
  WHERE response_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
    AND _commit_version <= """ + version_bound + """) WHERE r = 1"""


SNAPSHOT_CHANGES_SQL = """
WITH o AS (""" + state_at_sql("100000") + """), n AS (""" + state_at_sql("200000") + """),
j AS (SELECT coalesce(o.response_id, n.response_id) AS response_id,
        coalesce(NOT o.deleted, false) AS oe, coalesce(NOT n.deleted, false) AS ne,
        o.question_label AS ol, o.question_response AS ot, n.question_label AS nl, n.question_response AS nt
      FROM o FULL JOIN n ON o.response_id = n.response_id)
SELECT response_id, CASE WHEN NOT oe AND ne THEN 'insert' WHEN oe AND NOT ne THEN 'delete' ELSE 'update' END
    AS change_type,
  CASE WHEN ne THEN nl END AS question_label, CASE WHEN ne THEN nt END AS question_response
FROM j WHERE (oe <> ne) OR (oe AND ne AND (ol IS DISTINCT FROM nl OR ot IS DISTINCT FROM nt))
"""

INDEX_SYNC_SQL = """
SELECT response_id, question_label, question_response, version AS last_version
FROM (""" + state_at_sql("9223372036854775807") + """)
WHERE NOT deleted AND coalesce(question_response, '') <> ''
"""
