"""Registry of the jobs and reports exposed by the CLI, in pipeline order."""

from hustings.plans import refresh
from hustings.plans.collection import (
    archive,
    coverage,
    fetching,
    files,
    loading,
    pages,
    planning,
    repairs,
    replay,
    roster,
    runs,
)
from hustings.plans.exploration import columns, distributions, report, sketches
from hustings.plans.features import (
    campaign,
    candidacies,
    concerns,
    incremental,
    influence,
    keywords,
    seats,
    sentiment,
    table,
)
from hustings.plans.loading import (
    checks,
    database,
    duplicates,
    legacy,
    lists,
    merging,
    posts,
    quarantine,
    retirement,
)
from hustings.plans.modelling import (
    districts,
    encoding,
    evaluation,
    frame,
    metrics,
    training,
)
from hustings.plans.tags import authors, dictionary, usage
from hustings.streaming import features, ingest, monitoring

COMMANDS = (
    roster.roster_summary,
    roster.roster_batches,
    roster.untargeted_accounts,
    coverage.reconcile_targets,
    planning.collection_plan,
    fetching.timeline_requests,
    fetching.fetch_timelines,
    replay.replay_timelines,
    pages.follow_page_chains,
    pages.pages_to_refetch,
    planning.assign_period,
    runs.collection_report,
    runs.collect_posts,
    repairs.missed_late_posts,
    repairs.backfill_late_posts,
    coverage.collection_coverage,
    files.archive_index,
    files.inspect_archive,
    files.daily_histogram,
    archive.compact_archive,
    lists.read_candidates,
    lists.read_candidacies,
    posts.flatten_posts,
    checks.check_required_values,
    checks.check_text_lengths,
    checks.check_formats,
    checks.check_unique_keys,
    checks.check_foreign_keys,
    duplicates.duplicate_candidates,
    quarantine.quarantine_rows,
    database.load_database,
    loading.collect_and_load,
    posts.upsert_posts,
    posts.export_post_text,
    legacy.audit_post_files,
    legacy.load_legacy_posts,
    merging.merge_legacy_posts,
    retirement.retire_old_loads,
    usage.post_tag_lists,
    usage.tag_occurrences,
    usage.tag_pairs,
    dictionary.build_tag_tables,
    dictionary.upsert_tags,
    authors.posts_with_tags,
    authors.top_tags_by_party,
    candidacies.candidacy_view,
    seats.district_seat_history,
    concerns.concern_posts,
    keywords.suggest_concern_keywords,
    table.extract_feature_table,
    table.window_features_long,
    incremental.refresh_features_incremental,
    campaign.countdown_features,
    campaign.party_engagement,
    campaign.district_popularity_rank,
    influence.mention_influence,
    sentiment.campaign_sentiment,
    report.feature_preview,
    report.explore_features,
    columns.category_counts,
    columns.missing_value_matrix,
    distributions.threshold_counts,
    distributions.survival_counts,
    sketches.approx_engagement_quantiles,
    sketches.approx_feature_quantiles,
    sketches.approx_daily_distincts,
    sketches.approx_frequent_tags,
    frame.model_frame,
    frame.class_balance,
    frame.stratified_folds,
    encoding.fit_categories,
    encoding.encode_features,
    encoding.encoded_input_profile,
    metrics.feature_screening,
    metrics.baseline_metrics,
    training.tree_grid_scores,
    training.forest_grid_scores,
    training.train_decision_tree,
    training.train_random_forest,
    training.predict_with_model,
    evaluation.model_metrics,
    evaluation.feature_importances,
    evaluation.tree_top_nodes,
    evaluation.explain_predictions,
    evaluation.backtest_post_features,
    districts.predict_district_winners,
    districts.party_seat_forecast,
    refresh.refresh_end_to_end,
    ingest.stream_ingest_posts,
    ingest.stream_tag_tables,
    monitoring.stream_high_water_marks,
    monitoring.stream_daily_counts,
    monitoring.stream_page_audit,
    features.stream_window_features,
    features.stream_rescore_candidates,
)
