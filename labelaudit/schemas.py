"""Fixed schemas and value sets of the label-audit tables.

Every table is read with an explicit schema so that a changed file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, F, B, TS = (T.StringType(), T.IntegerType(), T.LongType(),
                        T.DoubleType(), T.FloatType(), T.BooleanType(),
                        T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Allowed values, compared exactly (case and spaces matter).
SENTIMENT_LABELS = ("Positive", "Negative", "Neutral")
RELEVANCY_LABELS = ("useful", "profane but useful", "nonsense or irrelevant")
DECISIONS = ("accept", "override", "skip")
REVIEW_STATUSES = ("random_sample", "completed", "recommended")

# Model tag written with human evaluations.
DEFAULT_EVALUATION_MODEL = "human_validation_v1_legacy"

# The seven legacy aspect names, in the order the comment table stores them.
ASPECTS = ("pricing", "service", "food_and_beverage", "ambiance",
           "cleanliness", "wait_time", "other")

ENTRY = _schema(
    ("category", S), ("category_sentiment_label", S),
    ("category_sentiment_score", D), ("subcategory", S),
    ("subcategory_sentiment_label", S), ("subcategory_sentiment_score", D))
ENTRIES = T.ArrayType(ENTRY, True)
ENTRY_FIELDS = tuple(ENTRY.fieldNames())

TAXONOMY = _schema(("pair_id", I), ("category", S), ("subcategory", S))

SENTIMENT_ROWS = _schema(
    ("guest_sentiment_score_hash_key", S), ("survey_response_hash_key", S),
    ("survey_header_hash_key", S), ("date_key", S), ("visit_datetime", TS),
    ("visit_time", S), ("survey_response_id", S), ("question_id", S),
    ("question_label", S), ("question_response", S),
    ("response_relevancy", S), ("is_profanity_rewritten_flag", B),
    ("rewritten_question_response", S), ("overall_sentiment_label", S),
    ("overall_sentiment_score", I), ("comment_category", S),
    ("category_sentiment_label", S), ("category_sentiment_score", D),
    ("comment_subcategory", S), ("subcategory_sentiment_label", S),
    ("subcategory_sentiment_score", D), ("store_key", S), ("jvp_code", S),
    ("jvp_name", S), ("mvp_code", S), ("mvp_name", S), ("concept_code", S),
    ("day_part", S), ("part_week", I), ("part_month", I), ("part_year", I),
    ("source", S))

ASPECT_COMMENTS = _schema(
    ("response_id", L), ("question_label", S), ("question_response", S),
    ("sentiment_analysis", S),
    *[(f"aspect_{a}", S) for a in ASPECTS])

REVIEW_VECTORS = _schema(
    ("response_id", L), ("embedding", T.ArrayType(F, True)),
    ("embedding_model", S))

EVALUATIONS = _schema(
    ("evaluation_hash_key", S), ("survey_response_id", S),
    ("question_label", S), ("question_response", S),
    ("response_relevancy", S), ("overall_sentiment_label", S),
    ("overall_sentiment_score", I), ("category_subcategory_list", S),
    ("human_eval_profane", B), ("human_eval_rewritten_comment", S),
    ("human_eval_irrelevant", B), ("human_eval_overall_sentiment_label", S),
    ("human_eval_overall_sentiment_score", I),
    ("human_eval_category_sentiments", S),
    ("machine_eval_profane", B), ("machine_eval_rewritten_comment", S),
    ("machine_eval_irrelevant", B),
    ("machine_eval_overall_sentiment_label", S),
    ("machine_eval_overall_sentiment_score", I),
    ("machine_eval_category_sentiments", S),
    ("human_eval_pricing", F), ("human_eval_other", F),
    ("human_eval_food_experience", F), ("human_eval_wait_time", F),
    ("human_eval_service", F), ("human_eval_cleanliness", F),
    ("human_eval_ambiance", F), ("store_key", S), ("visit_datetime", TS),
    ("evaluation_model", S), ("created_at", TS), ("updated_at", TS))
EVALUATION_COLUMNS = tuple(EVALUATIONS.fieldNames())
LEGACY_ASPECT_COLUMNS = (
    "human_eval_pricing", "human_eval_other", "human_eval_food_experience",
    "human_eval_wait_time", "human_eval_service", "human_eval_cleanliness",
    "human_eval_ambiance")

DECISION_ROWS = _schema(
    ("decision_id", S), ("response_id", S), ("decision", S),
    ("updated_labels", S), ("corrections_made", I), ("decided_at", TS))

RECOMMENDATIONS = _schema(
    ("source_review_id", S), ("recommended_review_id", S),
    ("similarity_score", F), ("recommendation_timestamp", TS),
    ("source_review_text", S), ("is_active", B))
RECOMMENDATION_COLUMNS = tuple(RECOMMENDATIONS.fieldNames())

COMMENT_FEED = _schema(
    ("response_id", L), ("question_label", S), ("question_response", S),
    ("_change_type", S), ("_commit_version", L), ("_commit_timestamp", TS))

LABEL_EDITS = _schema(
    ("edit_id", S), ("response_id", S), ("seq", I), ("action", S),
    ("category", S), ("subcategory", S), ("score", D), ("edited_at", TS))

# Latest known change of every key of the comment table, as the index sync keeps it.
INDEX_STATE = _schema(
    ("response_id", L), ("version", L), ("rank", I), ("question_label", S),
    ("question_response", S), ("deleted", B))

ASPECT_EDITS = _schema(
    ("edit_id", S), ("response_id", S), ("aspect", S), ("action", S), ("value", D), ("edited_at", TS))

REVIEW_VIEWS = _schema(
    ("view_id", S), ("response_id", S), ("reviewer_id", S), ("shown_at", TS), ("decision_id", S))

SEARCH_REQUESTS = _schema(
    ("request_id", S), ("query_text", S), ("exclude_response_id", S), ("requested_at", TS))

SEARCH_OPENS = _schema(
    ("open_id", S), ("request_id", S), ("response_id", L), ("opened_at", TS))

TABLES = {
    "taxonomy": TAXONOMY,
    "sentiment_rows": SENTIMENT_ROWS,
    "aspect_comments": ASPECT_COMMENTS,
    "review_vectors": REVIEW_VECTORS,
    "evaluations": EVALUATIONS,
    "decisions": DECISION_ROWS,
    "recommendations": RECOMMENDATIONS,
    "comment_feed": COMMENT_FEED,
    "label_edits": LABEL_EDITS,
    "aspect_edits": ASPECT_EDITS,
    "review_views": REVIEW_VIEWS,
    "search_requests": SEARCH_REQUESTS,
    "search_opens": SEARCH_OPENS,
}
