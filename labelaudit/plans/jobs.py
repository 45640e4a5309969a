"""Ready-to-run jobs: each reads the tables it needs from ``tables_dir``
(a folder holding ``<table>.parquet``) and returns its result DataFrame.

Jobs that must write tables (ingest, quarantine, upserts, indexes) write
below the session's shared folder (``spark.checkpoint.dir``) and return
the written table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit import schemas
from labelaudit.operators import evaluation as EV
from labelaudit.operators import fold as FO
from labelaudit.operators import metrics as ME
from labelaudit.operators import quality as QU
from labelaudit.operators import review_view as RV
from labelaudit.operators import sampling as SA
from labelaudit.session import new_run_dir, written
from labelaudit.sources import ingest as IN
from labelaudit.sources.tables import read_table, table_path

# Queue page size: 20 reviews per page.
PAGE_SIZE = 20
DEFAULT_SEED = 42
# Store used when a store filter is asked for without one (the largest).
DEFAULT_STORE = "S0417"


def _t(spark, d, name):
    return read_table(spark, d, name)


def _folded(spark, d):
    return FO.fold_reviews(_t(spark, d, "sentiment_rows"))


def _headers(spark, d):
    return FO.review_headers(_t(spark, d, "sentiment_rows"))


# ---- fold and sampling -------------------------------------------------

def fold_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per review: header of its first row and its ordered kept entries."""
    return _folded(spark, tables_dir)


def rejected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that cannot be folded, with the first reason and their distinct row count."""
    return FO.rejected_reviews(_t(spark, tables_dir, "sentiment_rows"))


def unvalidated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids of the source that have no evaluation yet."""
    return SA.unvalidated_reviews(_t(spark, tables_dir, "sentiment_rows"),
                                  _t(spark, tables_dir, "evaluations"))


def unvalidated_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unevaluated review ids with SQL NOT IN semantics (a null evaluation id empties it)."""
    return SA.unvalidated_not_in(_t(spark, tables_dir, "sentiment_rows"),
                                 _t(spark, tables_dir, "evaluations"))


def random_sample(spark: SparkSession, tables_dir: str, n: int = PAGE_SIZE,
                  offset: int = 0, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded page of unevaluated review ids for the review queue."""
    return SA.random_sample(_t(spark, tables_dir, "sentiment_rows"),
                            _t(spark, tables_dir, "evaluations"), n, offset, seed)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = PAGE_SIZE,
                offset: int = 0, seed: int = DEFAULT_SEED) -> DataFrame:
    """All source rows of a seeded page of unevaluated reviews, renamed to review columns."""
    src = _t(spark, tables_dir, "sentiment_rows")
    ids = SA.random_sample(src, _t(spark, tables_dir, "evaluations"), n, offset, seed)
    return SA.sample_rows(src, ids)


def dashboard_sample(spark: SparkSession, tables_dir: str, n: int = PAGE_SIZE,
                     offset: int = 0, seed: int = DEFAULT_SEED) -> DataFrame:
    """The queue page: sampled reviews folded, with strongest entry and category tags."""
    return RV.dashboard_sample(_t(spark, tables_dir, "sentiment_rows"),
                               _t(spark, tables_dir, "evaluations"), n, offset, seed)


def store_filter_after_page(spark: SparkSession, tables_dir: str,
                            store_key: str = DEFAULT_STORE, n: int = PAGE_SIZE,
                            offset: int = 0, seed: int = DEFAULT_SEED) -> DataFrame:
    """The queue page filtered to one store after paging (pages may come back short)."""
    return RV.store_filter_after_page(_t(spark, tables_dir, "sentiment_rows"),
                                      _t(spark, tables_dir, "evaluations"),
                                      store_key, n, offset, seed)


# ---- views of folded reviews ---------------------------------------------

def top_sentiment(spark, tables_dir):
    """Strongest sentiment entry of every review with its signed text, band and count text."""
    return RV.top_sentiment(_folded(spark, tables_dir))


def review_status(spark, tables_dir):
    """Per review: recommended when an entry has an extreme score, else random_sample."""
    return RV.review_status(_headers(spark, tables_dir))


def status_counts(spark, tables_dir):
    """Number of reviews per status of the extreme-score rule."""
    return RV.status_counts(_headers(spark, tables_dir))


def relevancy_counts(spark, tables_dir):
    """Number of reviews per model relevancy label, as stored."""
    return RV.relevancy_counts(_headers(spark, tables_dir))


def relevancy_flags(spark, tables_dir):
    """Both irrelevance rules side by side per review."""
    return RV.relevancy_flags(_headers(spark, tables_dir))


def pair_list(spark, tables_dir):
    """The 'category:subcategory' list text of each review's entries."""
    return RV.pair_lists(_folded(spark, tables_dir))


def category_json_roundtrip(spark, tables_dir):
    """Entries written as stored JSON and whether parsing it back gives them again."""
    return RV.json_roundtrip(_folded(spark, tables_dir))


def snippets(spark, tables_dir):
    """Each review's comment cut to 200 characters with an ellipsis."""
    return RV.snippets(_headers(spark, tables_dir))


def rewrite_rule(spark, tables_dir):
    """Edited flags made consistent: rewrite only when profane and non-blank; no entries when irrelevant."""
    return RV.rewrite_rule(_headers(spark, tables_dir))


def visit_text(spark, tables_dir):
    """Visit date and clock text of each review, in UTC."""
    return RV.visit_text(_headers(spark, tables_dir))


def score_bands(spark, tables_dir):
    """Band of each entry's category and subcategory score around 0.5."""
    return RV.score_bands(_folded(spark, tables_dir))


def category_rollup(spark, tables_dir):
    """Per review and category: the first entry's category score and label, and the entry count."""
    return RV.category_rollup(_folded(spark, tables_dir))


def taxonomy_coverage(spark, tables_dir):
    """Per review and taxonomy category: selected out of available subcategories."""
    return RV.taxonomy_coverage(_folded(spark, tables_dir), _t(spark, tables_dir, "taxonomy"))


# ---- evaluations -----------------------------------------------------------

def evaluations_current(spark, tables_dir):
    """The evaluation table repaired to one row per review id (latest update wins)."""
    return EV.evaluations_current(_t(spark, tables_dir, "evaluations"))


def review_detail(spark, tables_dir):
    """Current view of every review: latest human evaluation, else the model's labels."""
    return EV.review_detail(_t(spark, tables_dir, "sentiment_rows"),
                            _t(spark, tables_dir, "evaluations"))


def completed_page(spark, tables_dir, n: int = PAGE_SIZE, offset: int = 0):
    """A page of evaluated rows, newest first, renamed to review fields."""
    return EV.completed_page(_t(spark, tables_dir, "evaluations"), n, offset)


def reviews_by_status(spark, tables_dir, status: str = "random_sample"):
    """Review ids listed under a status tab (random_sample, completed, recommended or all)."""
    return EV.reviews_by_status(_t(spark, tables_dir, "sentiment_rows"),
                                _t(spark, tables_dir, "evaluations"),
                                _t(spark, tables_dir, "recommendations"), status)


def correction_count(spark, tables_dir):
    """How many of irrelevant, profane and rewrite people changed per evaluation."""
    return EV.correction_count(_t(spark, tables_dir, "evaluations"))


def relevancy_label(spark, tables_dir):
    """Relevancy label implied by the human flags, and whether it matches the stored one."""
    return EV.relevancy_label_check(_t(spark, tables_dir, "evaluations"))


def score_label(spark, tables_dir):
    """Label of the human overall score after rounding, and whether it matches the stored one."""
    return EV.score_label_check(_t(spark, tables_dir, "evaluations"))


def label_confusion(spark, tables_dir):
    """Reviews per (model label, human label) pair."""
    return EV.label_confusion(_t(spark, tables_dir, "evaluations"))


def category_json_parse(spark, tables_dir):
    """Stored human entry JSON parsed into typed entries with a status."""
    return EV.category_json_parse(_t(spark, tables_dir, "evaluations"))


# ---- metrics ---------------------------------------------------------------

def metrics_overview(spark, tables_dir):
    """The one-row audit overview: totals, extremes, agreement and corrections."""
    return ME.metrics_overview(_t(spark, tables_dir, "sentiment_rows"),
                               _t(spark, tables_dir, "evaluations"))


def agreement_metrics(spark, tables_dir):
    """Agreement on the overall score per joined row and per review."""
    return ME.agreement_metrics(_t(spark, tables_dir, "sentiment_rows"),
                                _t(spark, tables_dir, "evaluations"))


def store_month_agreement(spark, tables_dir):
    """Agreement on the overall score per store and UTC visit month."""
    return ME.store_month_agreement(_t(spark, tables_dir, "sentiment_rows"),
                                    _t(spark, tables_dir, "evaluations"))


def recommended_count(spark, tables_dir):
    """Reviews with and without an extreme-score row."""
    return ME.recommended_count(_t(spark, tables_dir, "sentiment_rows"))


def total_reviews_approx(spark, tables_dir):
    """HyperLogLog estimate of the distinct review ids."""
    return ME.total_reviews_approx(_t(spark, tables_dir, "sentiment_rows"))


# ---- data quality ----------------------------------------------------------

def range_violations(spark, tables_dir):
    """Every range or value-set rule each source row breaks, with the value."""
    return QU.range_violations(_t(spark, tables_dir, "sentiment_rows"))


def taxonomy_violations(spark, tables_dir):
    """Category pairs used in source rows that are not taxonomy pairs, with counts."""
    return QU.taxonomy_violations(_t(spark, tables_dir, "sentiment_rows"),
                                  _t(spark, tables_dir, "taxonomy"))


def duplicate_entry_groups(spark, tables_dir):
    """Reviews where the model scored one category pair more than once."""
    return QU.duplicate_entry_groups(_t(spark, tables_dir, "sentiment_rows"))


def quality_profile(spark, tables_dir):
    """Rows, null keys, null and blank texts, and valid rows of the comment table."""
    return QU.quality_profile(_t(spark, tables_dir, "aspect_comments"))


def table_profile(spark, tables_dir, table: str = "evaluations"):
    """Column positions, names and types of a table with its row count."""
    return QU.table_profile(_t(spark, tables_dir, table))


def preview_rows(spark, tables_dir, n: int = 3):
    """The first key and text pairs of the comment table."""
    return QU.preview_rows(_t(spark, tables_dir, "aspect_comments"), n)


def string_key_view(spark, tables_dir):
    """The comment table with its key as decimal text."""
    return QU.string_key_view(_t(spark, tables_dir, "aspect_comments"))


def min_text_filter(spark, tables_dir, n: int = 10):
    """Comments with at least ten characters after trimming white space."""
    return QU.min_text_filter(_t(spark, tables_dir, "aspect_comments"), n)


def aspect_payload(spark, tables_dir):
    """The seven stored aspect texts of each comment as numbers and bands."""
    return QU.aspect_payload(_t(spark, tables_dir, "aspect_comments"))


def aspects_unpivot(spark, tables_dir):
    """One row per comment and aspect with a value."""
    return QU.aspects_unpivot(_t(spark, tables_dir, "aspect_comments"))


def null_defaults(spark, tables_dir):
    """Display and write defaults applied to each distinct source row."""
    return QU.null_defaults(_t(spark, tables_dir, "sentiment_rows"))


def evaluation_key(spark, tables_dir, model: str = schemas.DEFAULT_EVALUATION_MODEL):
    """Evaluation hash key of every source review id for a model tag."""
    return QU.evaluation_keys(_t(spark, tables_dir, "sentiment_rows"), model)


# ---- validated ingest ------------------------------------------------------

def ingest_sentiment_rows(spark, tables_dir):
    """Validated load: writes valid rows once as the clean source table and returns it."""
    clean, _ = IN.ingest_sentiment_rows(
        spark, table_path(tables_dir, "sentiment_rows"), table_path(tables_dir, "taxonomy"),
        new_run_dir(spark, "ingest_sentiment_rows"))
    return clean


def source_quarantine(spark, tables_dir):
    """Validated load: the rows that fail, each with its first broken rule."""
    _, quarantine = IN.ingest_sentiment_rows(
        spark, table_path(tables_dir, "sentiment_rows"), table_path(tables_dir, "taxonomy"),
        new_run_dir(spark, "ingest_sentiment_rows"))
    return quarantine


# ---- decisions and the evaluation table ------------------------------------

# Time stamped on rows written by the batch jobs below when no time is
# given, so that reruns give identical tables.
DEFAULT_AS_OF = "2025-07-01T00:00:00Z"


def _decision_inputs(spark, d):
    return (_t(spark, d, "decisions"), _t(spark, d, "sentiment_rows"), _t(spark, d, "evaluations"))


def decision_validation(spark, tables_dir):
    """Invalid decisions with their reason, written to a quarantine table."""
    from labelaudit.operators import decisions as DC

    rejects = DC.decision_rejects(*_decision_inputs(spark, tables_dir))
    out = new_run_dir(spark, "decision_quarantine")
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def latest_decision(spark, tables_dir):
    """The latest valid decision per review."""
    from labelaudit.operators import decisions as DC

    return DC.latest_decision(DC.valid_decisions(*_decision_inputs(spark, tables_dir)))


def apply_decisions(spark, tables_dir):
    """Each valid accept/override decision turned into human labels beside the model's."""
    from labelaudit.operators import decisions as DC

    d, src, ev = _decision_inputs(spark, tables_dir)
    state = EV.review_state(src, ev, DC.named_reviews(d), with_entries=False)
    return DC.apply_checked(DC.checked_with_state(d, state))


def upsert_evaluations(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Applies all valid decisions, writes the next version of the evaluation
    table beside the given one and returns it; decisions that cannot be applied
    are written to a quarantine next to it."""
    from labelaudit.operators import decisions as DC
    from labelaudit.operators import upsert as UP

    d, src, ev = _decision_inputs(spark, tables_dir)
    rv = written(FO.fold_reviews(src, DC.named_reviews(d)), "decided_reviews")
    checked = written(DC.with_decision_reason(d, src, ev, rv=rv), "checked_decisions")
    written(checked.where("_reason is not null"), "decision_quarantine")
    valid = checked.where("_reason is null").drop("_reason")
    return written(UP.upsert_valid(ev, src, valid, as_of, rv=rv), "evaluations")


# ---- streams and change feeds ---------------------------------------------

# Default versions compared by the snapshot change job.
DEFAULT_OLD_VERSION = 100000
DEFAULT_NEW_VERSION = 200000


def snapshot_changes(spark, tables_dir, v_old: int = DEFAULT_OLD_VERSION,
                     v_new: int = DEFAULT_NEW_VERSION):
    """Keys inserted, updated or deleted in the comment table between two versions."""
    from labelaudit.sources.changefeed import snapshot_changes as changes

    return changes(_t(spark, tables_dir, "comment_feed"), v_old, v_new)


def stream_decisions(spark, tables_dir):
    """Runs the decision stream over the decisions table until everything
    available is applied and returns the resulting evaluation table."""
    from labelaudit.streaming.decisions_stream import EvaluationStore
    from labelaudit.streaming.decisions_stream import stream_decisions as start

    run = new_run_dir(spark, "stream_decisions")
    store = EvaluationStore(spark, f"{run}/store", table_path(tables_dir, "evaluations"))
    q = start(spark, table_path(tables_dir, "decisions"), _t(spark, tables_dir, "sentiment_rows"), store,
              f"{run}/checkpoint")
    q.awaitTermination()
    return store.current()


def sync_index_triggered(spark, tables_dir):
    """Processes the comment feed available now and returns the index rows."""
    from labelaudit.streaming.index_sync import IndexState, sync_index

    run = new_run_dir(spark, "sync_index")
    state = IndexState(spark, f"{run}/index")
    q = sync_index(spark, table_path(tables_dir, "comment_feed"), state, f"{run}/checkpoint")
    q.awaitTermination()
    return state.index_rows()


def sync_index_continuous(spark, tables_dir, interval: str = "1 second"):
    """The same sync on a processing-time trigger; runs until the feed
    present at start is processed, then stops and returns the index rows."""
    from labelaudit.streaming.index_sync import IndexState, sync_index

    run = new_run_dir(spark, "sync_index_continuous")
    state = IndexState(spark, f"{run}/index")
    q = sync_index(spark, table_path(tables_dir, "comment_feed"), state, f"{run}/checkpoint",
                   processing_time=interval)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return state.index_rows()


# ---- similarity --------------------------------------------------------------

def _index(spark, d):
    from labelaudit.operators import similarity as SI

    return SI.index_source(_t(spark, d, "aspect_comments"), _t(spark, d, "review_vectors"))


def _written_index(spark, d, job):
    """The index built once and written for this run, so the search reads
    one computed table instead of recomputing the comment/vector join."""
    out = new_run_dir(spark, job)
    _index(spark, d).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _corrected_ids(spark, d):
    """Reviews corrected by an override with at least one correction."""
    from labelaudit.operators import decisions as DC

    valid = DC.valid_decisions(*_decision_inputs(spark, d))
    return (valid.where((F.col("decision") == "override") & (F.col("corrections_made") > 0))
            .select("response_id").distinct())


def index_source(spark, tables_dir):
    """Builds the index table, writes it and returns it as read back."""
    out = new_run_dir(spark, "index_source")
    _index(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def knn_exact(spark, tables_dir, k: int = 10):
    """Exact top-k most similar comments of each corrected review."""
    from labelaudit.operators import similarity as SI

    return SI.knn_exact(_index(spark, tables_dir), _corrected_ids(spark, tables_dir), k)


def knn_lsh(spark, tables_dir, k: int = 10):
    """Approximate neighbours; the index is written first so that its
    signatures and vectors are read from one computed table."""
    from labelaudit.operators import similarity as SI

    return SI.knn_lsh(_written_index(spark, tables_dir, "knn_lsh_index"),
                      _corrected_ids(spark, tables_dir), k)


def similar_reviews(spark, tables_dir, k: int = 10):
    """Neighbours of corrected reviews as review records for the recommended tab."""
    from labelaudit.operators import similarity as SI

    return SI.similar_reviews(knn_exact(spark, tables_dir, k), SI.index_texts(_t(spark, tables_dir, "aspect_comments")))


def text_vectors(spark, tables_dir):
    """TF-IDF vectors of comment texts for comments without a stored embedding."""
    from labelaudit.operators import similarity as SI

    return SI.text_vectors(_t(spark, tables_dir, "aspect_comments"),
                           vectors=_t(spark, tables_dir, "review_vectors"))


# ---- recommendations -------------------------------------------------------

def recommendation_groups(spark, tables_dir):
    """Active recommendations grouped by source review and text."""
    from labelaudit.operators import recommend as RC

    return RC.recommendation_groups(_t(spark, tables_dir, "recommendations"))


def latest_groups(spark, tables_dir, m: int = 5):
    """The newest active recommendation groups with their position."""
    from labelaudit.operators import recommend as RC

    return RC.latest_groups(RC.recommendation_groups(_t(spark, tables_dir, "recommendations")), m)


def recommendations_for_source(spark, tables_dir):
    """Per source review, its surviving recommended reviews, best first."""
    from labelaudit.operators import recommend as RC

    return RC.recommendations_for_source(_t(spark, tables_dir, "recommendations"),
                                         _t(spark, tables_dir, "sentiment_rows"))


def recommended_page(spark, tables_dir, m: int = 5, n: int = PAGE_SIZE, offset: int = 0):
    """One flat page of recommended reviews from the newest groups."""
    from labelaudit.operators import recommend as RC

    rec = _t(spark, tables_dir, "recommendations")
    return RC.recommended_page(RC.latest_groups(RC.recommendation_groups(rec), m),
                               RC.recommendations_for_source(rec, _t(spark, tables_dir, "sentiment_rows")),
                               n, offset)


def recommendation_groups_nested(spark, tables_dir):
    """Each active group with its recommended reviews nested in rank order."""
    from labelaudit.operators import recommend as RC

    rec = _t(spark, tables_dir, "recommendations")
    return RC.recommendation_groups_nested(
        RC.recommendation_groups(rec),
        RC.recommendations_for_source(rec, _t(spark, tables_dir, "sentiment_rows")))


def recommendation_repair(spark, tables_dir):
    """Stored recommendations with one active set per source and no repeated rows."""
    from labelaudit.operators import recommend as RC

    return RC.recommendation_repair(_t(spark, tables_dir, "recommendations"))


def recommend_after_correction(spark, tables_dir, k: int = 5, as_of: str = DEFAULT_AS_OF):
    """Finds the k nearest comments of each corrected review and stores them
    as its only active set: the whole recommendations table is written anew
    beside the given one, and returned."""
    from labelaudit.operators import recommend as RC
    from labelaudit.operators import similarity as SI

    nb = written(knn_exact(spark, tables_dir, k), "new_neighbours")  # used twice, searched for once
    texts = SI.index_texts(_t(spark, tables_dir, "aspect_comments"))
    return written(RC.replace_recommendations(_t(spark, tables_dir, "recommendations"), nb, texts, as_of), "recommendations")


# ---- entry diff and editor logs -------------------------------------------

def category_diff(spark, tables_dir):
    """Which entries people added, removed, rescored or kept per evaluated review."""
    from labelaudit.operators import diff as DF

    return DF.category_diff(_t(spark, tables_dir, "evaluations"))


def category_diff_rollup(spark, tables_dir):
    """The entry diff rolled up to flags per review and category."""
    from labelaudit.operators import diff as DF

    return DF.category_diff_rollup(_t(spark, tables_dir, "evaluations"))


def set_category_score(spark, tables_dir):
    """Entries changed by each review's latest category-score edit."""
    from labelaudit.operators import edits as ED

    return ED.set_category_score(_t(spark, tables_dir, "label_edits"), _folded(spark, tables_dir))


def score_clamp(spark, tables_dir):
    """Whether edited scores are in range, and the value a slider would hold."""
    from labelaudit.operators import edits as ED

    return ED.score_clamp(_t(spark, tables_dir, "label_edits"))


def replay_edits(spark, tables_dir):
    """Each review's entry list after replaying its category-editor log."""
    from labelaudit.operators import edits as ED

    edits = _t(spark, tables_dir, "label_edits")
    rv = FO.fold_reviews(_t(spark, tables_dir, "sentiment_rows"), edits.select("response_id").distinct())
    return ED.replay_edits(edits, rv, _t(spark, tables_dir, "taxonomy"))


# ---- further audit reports -------------------------------------------------

def backlog_by_store(spark, tables_dir):
    """Per store: pending and evaluated reviews and the evaluated share."""
    return ME.backlog_by_store(_t(spark, tables_dir, "sentiment_rows"), _t(spark, tables_dir, "evaluations"))


def decision_mix_daily(spark, tables_dir):
    """Decisions per UTC day and decision value, with their corrections."""
    return ME.decision_mix_daily(_t(spark, tables_dir, "decisions"))


def category_correction_rates(spark, tables_dir):
    """Per category pair: how often people added, removed, rescored or kept it."""
    from labelaudit.operators import diff as DF

    return DF.category_correction_rates(_t(spark, tables_dir, "evaluations"))


# ---- source scans and totals -----------------------------------------------

def scan_source(spark, tables_dir):
    """Every source row with the sixteen review columns, renamed."""
    from labelaudit.sources.tables import review_rows

    return review_rows(_t(spark, tables_dir, "sentiment_rows"))


def distinct_reviews(spark, tables_dir):
    """Distinct non-null review ids of the source."""
    return SA.source_ids(_t(spark, tables_dir, "sentiment_rows"))


def unique_categories(spark, tables_dir):
    """Distinct categories of each review in first-seen order."""
    return RV.unique_categories(_folded(spark, tables_dir))


def total_reviews(spark, tables_dir):
    """Exact number of distinct review ids in the source."""
    return ME.total_reviews(_t(spark, tables_dir, "sentiment_rows"))


def completed_total(spark, tables_dir):
    """Number of distinct evaluated review ids."""
    return ME.completed_total(_t(spark, tables_dir, "evaluations"))


def legacy_aspect_columns(spark, tables_dir):
    """Review ids with the seven legacy aspect columns as typed nulls."""
    from labelaudit.operators.upsert import legacy_aspect_rows

    return legacy_aspect_rows(_folded(spark, tables_dir))


# ---- review records, history and reports -------------------------------------

def review_records(spark, tables_dir):
    """Full review records behind every status tab."""
    return EV.review_records(*(_t(spark, tables_dir, t) for t in ("sentiment_rows", "evaluations", "recommendations")))


def review_queue_refresh(spark, tables_dir, n: int = PAGE_SIZE, seed: int = DEFAULT_SEED):
    """Every queued review's place and page before and after people finish part of the queue."""
    from labelaudit.operators import decisions as DC

    d, src, ev = _decision_inputs(spark, tables_dir)
    finished = DC.valid_decisions(d, src, ev).where("decision != 'skip'")
    return SA.queue_refresh(src, ev, finished, n, seed)


def decision_audit_log(spark, tables_dir):
    """Each applied decision with its review's labels before and after it."""
    from labelaudit.operators import decisions as DC
    from labelaudit.operators.history import decision_audit_log as log

    d, src, ev = _decision_inputs(spark, tables_dir)
    return log(DC.valid_decisions(d, src, ev), EV.review_state(src, ev, DC.named_reviews(d)))


def replay_aspect_edits(spark, tables_dir):
    """Aspect values of each review after replaying its slider edits."""
    from labelaudit.operators import edits as ED

    return ED.replay_aspect_edits(_t(spark, tables_dir, "aspect_edits"), _t(spark, tables_dir, "aspect_comments"))


def category_scores_by_store(spark, tables_dir):
    """Corrected category scores per store and month, beside the model's."""
    from labelaudit.operators import reports as RP

    return RP.category_scores_by_store(_t(spark, tables_dir, "sentiment_rows"), _t(spark, tables_dir, "evaluations"))


def conflicting_labels(spark, tables_dir):
    """Reviews with the same comment but different labels."""
    from labelaudit.operators import reports as RP

    return RP.conflicting_labels(_t(spark, tables_dir, "sentiment_rows"))


def reviewer_corrections_by_category(spark, tables_dir):
    """Monthly counts of entries that people added, removed or rescored."""
    from labelaudit.operators import reports as RP

    return RP.corrections_by_category(_t(spark, tables_dir, "evaluations"))


def reviewer_report(spark, tables_dir):
    """Decisions, corrections, agreement and speed of every reviewer."""
    from labelaudit.operators import decisions as DC
    from labelaudit.operators import reports as RP

    return RP.reviewer_report(DC.valid_decisions(*_decision_inputs(spark, tables_dir)), apply_decisions(spark, tables_dir),
                              _t(spark, tables_dir, "review_views"))


def labels_as_shown(spark, tables_dir):
    """For every time a person opened a review, the labels they saw."""
    from labelaudit.operators import decisions as DC
    from labelaudit.operators.history import decision_audit_log as log
    from labelaudit.operators.viewing import labels_as_shown as shown

    d, src, ev = _decision_inputs(spark, tables_dir)
    views = _t(spark, tables_dir, "review_views")
    ids = DC.named_reviews(d).union(DC.named_reviews(views)).distinct()
    state = written(EV.review_state(src, ev, ids), "labels_before_decisions")
    steps = written(log(DC.valid_decisions(d, src, ev), state), "decision_steps")
    return shown(views, steps, state)


def reviewer_sessions(spark, tables_dir, gap: str = "30 minutes"):
    """Working sessions of every reviewer, from views read as a stream."""
    from labelaudit.operators.viewing import reviewer_sessions as sessions
    from labelaudit.sources.stored import StoredTable
    from labelaudit.streaming.views_stream import stream_views

    run = new_run_dir(spark, "reviewer_sessions")
    views = StoredTable(spark, f"{run}/views", schemas.REVIEW_VIEWS)
    stream_views(spark, table_path(tables_dir, "review_views"), views, f"{run}/checkpoint").awaitTermination()
    return sessions(views.read(), gap)


def settled_labels(spark, tables_dir):
    """The label most likely to be right where several people judged one review."""
    from labelaudit.operators import decisions as DC
    from labelaudit.operators import viewing as VW

    valid = DC.valid_decisions(*_decision_inputs(spark, tables_dir))
    return VW.settled_labels(VW.votes_of(apply_decisions(spark, tables_dir), valid, _t(spark, tables_dir, "review_views")))


def agreement_shifts(spark, tables_dir):
    """The month since which model and people agree more or less, per store."""
    return ME.agreement_shifts(store_month_agreement(spark, tables_dir))


def labels_for_copies(spark, tables_dir):
    """Pending reviews with the labels that people gave the same comment elsewhere."""
    from labelaudit.operators.copies import labels_for_copies as carry

    return carry(_t(spark, tables_dir, "sentiment_rows"), _t(spark, tables_dir, "evaluations"))


def profanity_check(spark, tables_dir):
    """Comments with words that people mask elsewhere, and which of them readers still see."""
    from labelaudit.operators import masking as MA

    masked = written(MA.masked_words(_t(spark, tables_dir, "evaluations")), "masked_words")
    return MA.profanity_check(review_detail(spark, tables_dir), masked)


def next_to_label(spark, tables_dir, n: int = PAGE_SIZE):
    """The pending reviews that differ most from everything people have labelled."""
    from labelaudit.operators.selection import next_to_label as pick

    return pick(_index(spark, tables_dir), _t(spark, tables_dir, "sentiment_rows"), _t(spark, tables_dir, "evaluations"), n)


def search_by_meaning(spark, tables_dir, k: int = 10):
    """The stored comments that mean about the same as each requested text."""
    from labelaudit.operators import meaning as MG
    from labelaudit.operators import search as SE

    index = _written_index(spark, tables_dir, "meaning_index")
    comments = SE.indexed_comments(_t(spark, tables_dir, "aspect_comments"))
    return MG.search(_t(spark, tables_dir, "search_requests"), comments, index, k)


def search_by_text(spark, tables_dir, k: int = 10):
    """The stored comments most similar to each requested text.  The text index
    is written once and can be searched again."""
    from labelaudit.operators import search as SE

    comments = written(SE.indexed_comments(_t(spark, tables_dir, "aspect_comments")), "indexed_comments")
    stored, out = [], new_run_dir(spark, "text_index")
    for name, table in zip(("weights", "worth"), SE.text_index(comments)):
        table.write.parquet(f"{out}/{name}")
        stored.append(spark.read.parquet(f"{out}/{name}"))
    bounds = written(SE.word_bounds(stored[0]), "word_bounds")
    return SE.search(_t(spark, tables_dir, "search_requests"), comments, *stored, bounds, k)


def search_quality(spark, tables_dir, k: int = 10):
    """Per month, how often people opened or corrected what the text search returned."""
    from labelaudit.operators import decisions as DC
    from labelaudit.operators import search as SE

    return SE.search_quality(written(search_by_text(spark, tables_dir, k), "search_results"), _t(spark, tables_dir, "search_requests"),
                             _t(spark, tables_dir, "search_opens"), DC.valid_decisions(*_decision_inputs(spark, tables_dir)))
