"""Registry of queries by name. Each query takes a session and the input data directory, and returns a DataFrame."""

from getsuji.plans.analysis import (
    areas,
    cleaning,
    correlations,
    growth,
    range_rules,
    seasons,
    structure,
)
from getsuji.plans.history import revisions, rollback, upserts
from getsuji.plans.loading import compaction, extract, load, replay
from getsuji.plans.mart import changes, exports, publish, refresh, serving, strict
from getsuji.plans.models import (
    balancing,
    clusters,
    decomposition,
    forecasts,
    linking,
    nowcasts,
    peers,
    sampling,
    sketches,
    suggestions,
)
from getsuji.plans.quality import files, labels, loads, overcount, spellings, totals
from getsuji.streaming import figures, ingest, mart, monitors

_ALL_QUERIES = [
    extract.extract_national_table,
    load.load_csv_replace,
    load.load_csv_append,
    load.load_csv_by_header,
    load.quarantine_csv_lines,
    replay.replay_loads,
    extract.publish_landing_folder,
    compaction.compact_raw_table,
    exports.staged_ordered_export,
    exports.categorised_ordered_export,
    exports.mart_ordered_export,
    publish.stage_monthly,
    publish.categorise_industries,
    publish.large_category_dimension,
    publish.build_mart,
    refresh.daily_mart_refresh,
    refresh.sound_mart_refresh,
    refresh.script_mart_refresh,
    refresh.source_to_mart,
    refresh.extract_append_stage,
    strict.stage_monthly_strict,
    strict.current_mart,
    serving.serve_latest_mart,
    changes.mart_refresh_changes,
    files.landed_file_checks,
    files.infer_landed_column_types,
    files.landed_file_changes,
    labels.parse_period_labels,
    labels.normalise_industry_labels,
    labels.industry_label_audit,
    labels.mart_fanout_audit,
    labels.classification_scope_check,
    labels.special_mark_counts,
    loads.check_load_row_counts,
    loads.row_flow_by_load,
    loads.repeated_cells_in_load,
    loads.publication_lag,
    overcount.mart_overcount,
    spellings.group_label_spellings,
    totals.reconcile_major_totals,
    totals.reconcile_grand_totals,
    totals.reconcile_period_totals,
    totals.recoverable_withheld_cells,
    revisions.fact_revision_history,
    revisions.load_change_counts,
    revisions.facts_as_of,
    revisions.provisional_revision_stats,
    upserts.upsert_current_facts,
    upserts.merge_landed_into_archive,
    upserts.refresh_changed_months,
    rollback.roll_back_faulty_loads,
    areas.area_rollup,
    areas.restate_merged_areas,
    cleaning.series_gaps,
    cleaning.fill_missing_months,
    cleaning.outlier_months,
    cleaning.harmonise_units,
    cleaning.industry_name_history,
    correlations.industry_correlations,
    growth.monthly_growth,
    growth.moving_and_fiscal_totals,
    growth.rebased_index,
    growth.decline_streaks,
    growth.slump_and_recovery,
    range_rules.classify_by_range_table,
    seasons.yearly_crosstab,
    seasons.seasonal_adjustment,
    structure.category_rollup,
    structure.growth_contributions,
    structure.diffusion_index,
    structure.top_areas_by_industry,
    structure.location_quotients,
    structure.sales_per_worker,
    structure.shift_share,
    balancing.balance_to_published_totals,
    clusters.cluster_seasonal_profiles,
    decomposition.model_based_seasonal_adjustment,
    forecasts.forecast_series,
    linking.link_series_over_breaks,
    nowcasts.predict_final_values,
    sampling.stratified_audit_sample,
    sketches.approx_distinct_series,
    sketches.approx_value_quantiles,
    suggestions.suggest_label_categories,
    peers.peer_districts,
    figures.stream_category_totals,
    figures.stream_revision_alerts,
    figures.stream_provisional_final_pairs,
    ingest.stream_csv_ingest,
    mart.stream_mart,
    monitors.stream_new_labels,
    monitors.stream_daily_load_volume,
    monitors.stream_feed_spells,
]

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
