"""Job entry points: each takes a SparkSession and the folder holding the
wiki tables (``<location>/<table>.parquet``) and returns the job's result
as a lazy DataFrame. ``python -m wikimaint`` runs them from the shell. Jobs
that also write tables take ``dry``, which keeps them from writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikimaint.config import run_folder
from wikimaint.operators import revisions
from wikimaint.plans import (categories, graphs, ingest, latest_text, maintenance, merging,
                             nearest_titles, orphans, patrol_history, patrol_model, pending, publishing,
                             redirects, reminders, report_pages, review, rewrites, rollback, sketches,
                             suggestions, text_store)
from wikimaint.sources.tables import load_wiki
from wikimaint.streaming import jobs as stream_jobs
from wikimaint.streaming import link_counts


# Category reports
def draft_polluted_categories(spark: SparkSession, location: str) -> DataFrame:
    return categories.draft_polluted_categories(load_wiki(spark, location))


def draft_polluted_categories_report(spark: SparkSession, location: str) -> DataFrame:
    return categories.draft_polluted_categories_report(load_wiki(spark, location))


def container_categories_with_pages(spark: SparkSession, location: str) -> DataFrame:
    return categories.container_categories_with_pages(load_wiki(spark, location))


def container_categories_report(spark: SparkSession, location: str) -> DataFrame:
    return categories.container_categories_report(load_wiki(spark, location))


def disambiguation_categories_with_pages(spark: SparkSession, location: str) -> DataFrame:
    return categories.disambiguation_categories_with_pages(load_wiki(spark, location))


def disambiguation_categories_report(spark: SparkSession, location: str) -> DataFrame:
    return categories.disambiguation_categories_report(load_wiki(spark, location))


def category_member_counts(spark: SparkSession, location: str) -> DataFrame:
    return categories.category_member_counts(load_wiki(spark, location))


def namespace_category_counts(spark: SparkSession, location: str) -> DataFrame:
    return categories.namespace_category_counts(load_wiki(spark, location))


def child_category_page_counts(spark: SparkSession, location: str) -> DataFrame:
    return categories.child_category_page_counts(load_wiki(spark, location))


# Orphans and links
def linked_orphans(spark: SparkSession, location: str) -> DataFrame:
    return orphans.linked_orphans(load_wiki(spark, location))


def linked_orphans_report(spark: SparkSession, location: str) -> DataFrame:
    return orphans.linked_orphans_report(load_wiki(spark, location))


def incoming_link_counts(spark: SparkSession, location: str) -> DataFrame:
    return orphans.incoming_link_counts(load_wiki(spark, location))


def untagged_orphans(spark: SparkSession, location: str) -> DataFrame:
    return orphans.untagged_orphans(load_wiki(spark, location))


def orphan_tag_audit(spark: SparkSession, location: str) -> DataFrame:
    return orphans.orphan_tag_audit(load_wiki(spark, location))


def wanted_pages(spark: SparkSession, location: str) -> DataFrame:
    return orphans.wanted_pages(load_wiki(spark, location))


# Redirect patrol
def autopatrol_allowlist(spark: SparkSession, location: str) -> DataFrame:
    return redirects.autopatrol_allowlist(load_wiki(spark, location))


def redirect_classification(spark: SparkSession, location: str) -> DataFrame:
    return redirects.redirect_classification(load_wiki(spark, location))


def patrollable_redirects(spark: SparkSession, location: str) -> DataFrame:
    return redirects.patrollable_redirects(load_wiki(spark, location))


def redirect_patrol_report(spark: SparkSession, location: str) -> DataFrame:
    return redirects.redirect_patrol_report(load_wiki(spark, location))


def redirect_patrol_actions(spark: SparkSession, location: str) -> DataFrame:
    return redirects.redirect_patrol_actions(load_wiki(spark, location))


def redirect_rule_counts(spark: SparkSession, location: str) -> DataFrame:
    return redirects.redirect_rule_counts(load_wiki(spark, location))


def allowlist_candidates(spark: SparkSession, location: str) -> DataFrame:
    return redirects.allowlist_candidates(load_wiki(spark, location))


def double_redirects(spark: SparkSession, location: str) -> DataFrame:
    return redirects.double_redirects(load_wiki(spark, location))


def broken_redirects(spark: SparkSession, location: str) -> DataFrame:
    return redirects.broken_redirects(load_wiki(spark, location))


def redirect_chain_resolution(spark: SparkSession, location: str) -> DataFrame:
    return redirects.redirect_chain_resolution(load_wiki(spark, location))


# Review state
def pages_to_unreview(spark: SparkSession, location: str) -> DataFrame:
    return review.pages_to_unreview(load_wiki(spark, location))


def unreview_report(spark: SparkSession, location: str) -> DataFrame:
    return review.unreview_report(load_wiki(spark, location))


def unreview_actions(spark: SparkSession, location: str) -> DataFrame:
    return review.unreview_actions(load_wiki(spark, location))


def global_group_reviews(spark: SparkSession, location: str) -> DataFrame:
    return review.global_group_reviews(load_wiki(spark, location))


def reviewer_rights_audit(spark: SparkSession, location: str) -> DataFrame:
    return review.reviewer_rights_audit(load_wiki(spark, location))


def reviewer_activity(spark: SparkSession, location: str) -> DataFrame:
    return review.reviewer_activity(load_wiki(spark, location))


def triage_backlog(spark: SparkSession, location: str) -> DataFrame:
    return review.triage_backlog(load_wiki(spark, location))


# Pending changes
def null_pending_changes(spark: SparkSession, location: str) -> DataFrame:
    return pending.null_pending_changes(load_wiki(spark, location))


def pending_accept_actions(spark: SparkSession, location: str) -> DataFrame:
    return pending.pending_accept_actions(load_wiki(spark, location))


def load_pending_queue(spark: SparkSession, location: str) -> DataFrame:
    return pending.load_pending_queue(load_wiki(spark, location))


def pending_backlog(spark: SparkSession, location: str) -> DataFrame:
    return pending.pending_backlog(load_wiki(spark, location))


def identity_reverts(spark: SparkSession, location: str) -> DataFrame:
    return pending.identity_reverts(load_wiki(spark, location))


def bot_edit_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return pending.bot_edit_outcomes(load_wiki(spark, location))


# Reminders
def reminder_opt_ins(spark: SparkSession, location: str) -> DataFrame:
    return reminders.reminder_opt_ins(load_wiki(spark, location))


def reminder_schedule_entries(spark: SparkSession, location: str) -> DataFrame:
    return reminders.reminder_schedule_entries(load_wiki(spark, location))


def due_reminders(spark: SparkSession, location: str) -> DataFrame:
    return reminders.due_reminders(load_wiki(spark, location))


def reminder_outbox(spark: SparkSession, location: str) -> DataFrame:
    return reminders.reminder_outbox(load_wiki(spark, location))


def schedule_validation(spark: SparkSession, location: str) -> DataFrame:
    return reminders.schedule_validation(load_wiki(spark, location))


def reminder_load_by_day(spark: SparkSession, location: str) -> DataFrame:
    return reminders.reminder_load_by_day(load_wiki(spark, location))


# Page text and rewrites
def current_page_text(spark: SparkSession, location: str) -> DataFrame:
    return revisions.current_page_text(load_wiki(spark, location))


def fix_stub_names(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.fix_stub_names(load_wiki(spark, location))


def disable_draft_categories(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.disable_draft_categories(load_wiki(spark, location))


def clean_closed_cases(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.clean_closed_cases(load_wiki(spark, location))


def apply_page_edits(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.apply_page_edits(load_wiki(spark, location))


def stub_name_audit(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.stub_name_audit(load_wiki(spark, location))


def draft_category_leaks(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.draft_category_leaks(load_wiki(spark, location))


def closed_case_holds(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.closed_case_holds(load_wiki(spark, location))


def fix_double_redirects(spark: SparkSession, location: str) -> DataFrame:
    return rewrites.fix_double_redirects(load_wiki(spark, location))


# Graphs
def category_descendants(spark: SparkSession, location: str) -> DataFrame:
    return graphs.category_descendants(load_wiki(spark, location))


def category_cycles(spark: SparkSession, location: str) -> DataFrame:
    return graphs.category_cycles(load_wiki(spark, location))


def link_pagerank(spark: SparkSession, location: str) -> DataFrame:
    return graphs.link_pagerank(load_wiki(spark, location))


def walled_gardens(spark: SparkSession, location: str) -> DataFrame:
    return graphs.walled_gardens(load_wiki(spark, location))


# Ingestion
def ingest_wiki_pages(spark: SparkSession, location: str) -> DataFrame:
    return ingest.ingest_wiki_pages(load_wiki(spark, location))


def ingest_revision_dump(spark: SparkSession, location: str) -> DataFrame:
    return ingest.ingest_revision_dump(load_wiki(spark, location))


def ingest_link_edges(spark: SparkSession, location: str) -> DataFrame:
    return ingest.ingest_link_edges(load_wiki(spark, location))


def ingest_triage_state(spark: SparkSession, location: str) -> DataFrame:
    return ingest.ingest_triage_state(load_wiki(spark, location))


# Sketches and similarity
def approx_distinct_linkers(spark: SparkSession, location: str) -> DataFrame:
    return sketches.approx_distinct_linkers(load_wiki(spark, location))


def approx_top_linked_targets(spark: SparkSession, location: str) -> DataFrame:
    return sketches.approx_top_linked_targets(load_wiki(spark, location))


def approx_page_length_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return sketches.approx_page_length_quantiles(load_wiki(spark, location))


def near_duplicate_pages(spark: SparkSession, location: str) -> DataFrame:
    return sketches.near_duplicate_pages(load_wiki(spark, location))


# Latest text and streams. Streams run until the input present at start is
# consumed, under a fresh folder below the shared checkpoint folder.
def upsert_current_text(spark: SparkSession, location: str) -> DataFrame:
    return latest_text.upsert_current_text(load_wiki(spark, location), run_folder(spark, "upsert_current_text"))


def stream_patrollable_redirects(spark: SparkSession, location: str) -> DataFrame:
    run = run_folder(spark, "stream_patrollable_redirects")
    stream_jobs.start_patrol_stream(spark, location, f"{run}/out", f"{run}/checkpoint"
                                    ).awaitTermination()
    return spark.read.parquet(f"{run}/out")


def stream_null_pending_changes(spark: SparkSession, location: str) -> DataFrame:
    run = run_folder(spark, "stream_null_pending_changes")
    stream_jobs.start_null_pending_stream(spark, location, f"{run}/out", f"{run}/checkpoint"
                                          ).awaitTermination()
    return spark.read.parquet(f"{run}/out")


def stream_current_text(spark: SparkSession, location: str) -> DataFrame:
    run = run_folder(spark, "stream_current_text")
    stream_jobs.start_latest_text_stream(spark, location, f"{run}/table", f"{run}/checkpoint"
                                         ).awaitTermination()
    return latest_text.read_latest_table(spark, f"{run}/table")


def revision_activity_windows(spark: SparkSession, location: str) -> DataFrame:
    run = run_folder(spark, "revision_activity_windows")
    stream_jobs.start_activity_stream(spark, location, f"{run}/out", f"{run}/checkpoint"
                                      ).awaitTermination()
    return stream_jobs.read_activity(spark, f"{run}/out")


def stream_link_counts(spark: SparkSession, location: str) -> DataFrame:
    run = run_folder(spark, "stream_link_counts")
    link_counts.start_link_change_stream(spark, location, f"{run}/changes", f"{run}/checkpoint-changes"
                                         ).awaitTermination()
    link_counts.start_link_count_stream(spark, f"{run}/changes", f"{run}/counts", f"{run}/checkpoint-counts"
                                        ).awaitTermination()
    return link_counts.read_link_counts(spark, f"{run}/counts")


# One maintenance run over the snapshot, written below the shared folder.
def scheduled_maintenance_run(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    run = None if dry else run_folder(spark, "scheduled_maintenance_run")
    return maintenance.run_maintenance(load_wiki(spark, location), run)


def publish_wiki_tables(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    if dry:
        return publishing.preview_wiki_tables(load_wiki(spark, location))
    return publishing.publish_wiki_tables(load_wiki(spark, location), run_folder(spark, "publish_wiki_tables"))


def report_lines(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    return report_pages.publish_report_lines(load_wiki(spark, location), None if dry else run_folder(spark, "report_lines"))


# Later corrections: each writes its tables below the shared folder
def patrol_backtest(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    return patrol_history.publish_patrol_backtest(load_wiki(spark, location), None if dry else run_folder(spark, "patrol_backtest"))


def merge_edit_conflicts(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    return merging.publish_merged_edits(load_wiki(spark, location), None if dry else run_folder(spark, "merge_edit_conflicts"))


def roll_back_user_edits(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    return rollback.publish_rollback(load_wiki(spark, location), None if dry else run_folder(spark, "roll_back_user_edits"))


def catch_up_reminders(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    return reminders.publish_catch_up(load_wiki(spark, location), None if dry else run_folder(spark, "catch_up_reminders"))


def store_revision_texts(spark: SparkSession, location: str, dry: bool = False) -> DataFrame:
    return text_store.store_revision_texts(load_wiki(spark, location), None if dry else run_folder(spark, "store_revision_texts"))


def redirect_target_suggestions(spark: SparkSession, location: str) -> DataFrame:
    return nearest_titles.redirect_target_suggestions(load_wiki(spark, location))


def category_tree_page_counts(spark: SparkSession, location: str) -> DataFrame:
    return graphs.category_tree_page_counts(load_wiki(spark, location))


# Learned scores
def redirect_patrol_model(spark: SparkSession, location: str) -> DataFrame:
    return patrol_model.redirect_patrol_model(load_wiki(spark, location))


def draft_category_suggestion(spark: SparkSession, location: str) -> DataFrame:
    return suggestions.draft_category_suggestion(load_wiki(spark, location))


def redirect_patrol_model_quality(spark: SparkSession, location: str) -> DataFrame:
    return patrol_model.publish_ranking_quality(
        load_wiki(spark, location), run_folder(spark, "redirect_patrol_model_quality"))


def draft_category_suggestion_accuracy(spark: SparkSession, location: str) -> DataFrame:
    return suggestions.publish_suggestion_accuracy(
        load_wiki(spark, location), run_folder(spark, "draft_category_suggestion_accuracy"))
