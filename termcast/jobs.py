"""Re-exports all jobs in one namespace. Each takes `(spark, data_dir, work_dir=None)` and returns a DataFrame."""

from termcast.plans.end_to_end import full_run
from termcast.plans.features.inputs import one_hot_features, train_test_split
from termcast.plans.features.planning import (
    allocate_study_years,
    cohort_retention,
    compulsory_pool,
    intake_vs_plan,
)
from termcast.plans.features.targets import (
    calendar_targets,
    preprocess_features,
    refresh_targets,
    target_alignment,
)
from termcast.plans.ingest.file_loads import csv_reject_report, load_term_files
from termcast.plans.ingest.interchange import build_term_dataset, export_terms_csv
from termcast.plans.ingest.ledger import resume_file_load
from termcast.plans.ingest.maintenance import (
    append_new_terms,
    compact_terms_table,
    upsert_terms,
)
from termcast.plans.insights.charts import (
    eda_report,
    feature_target_correlation,
    school_mean_bootstrap,
    season_mean_bootstrap,
    trend_band_bootstrap,
)
from termcast.plans.insights.dashboard import (
    active_schools_approx,
    dashboard_insights,
    dashboard_overview,
    enrollment_mix_by_term,
)
from termcast.plans.insights.publishing import publish_dashboard_data
from termcast.plans.insights.schools import (
    school_term_effects,
    school_trend_models,
    school_year_growth,
    seasonal_index,
)
from termcast.plans.monitoring.accuracy import (
    baseline_forecast_metrics,
    best_model_per_school,
    forecast_accuracy_by_term,
    forecast_error_quantiles,
    live_vs_logged_accuracy,
    worst_forecast_misses,
)
from termcast.plans.monitoring.evaluation import evaluate_on_current_table
from termcast.plans.monitoring.registries import registry_report, registry_to_history
from termcast.plans.monitoring.runs import best_run_per_version, metric_history_changes
from termcast.plans.quality.distributions import (
    column_profile,
    feature_drift,
    scenario_coverage_check,
)
from termcast.plans.quality.histories import duplicate_term_keys, lag_audit, term_gaps
from termcast.plans.quality.repairs import fill_missing_terms, unify_spellings
from termcast.plans.quality.rules import (
    calendar_mismatches,
    repair_totals,
    sum_rule_check,
    validate_and_quarantine,
)
from termcast.plans.scoring.closing import issue_term_forecasts
from termcast.plans.scoring.forecasts import predict_next_term, recursive_forecast
from termcast.plans.scoring.what_if import (
    credit_sweep,
    feature_importance,
    score_feature_table,
    score_scenarios,
)
from termcast.plans.training.feature_lists import compare_feature_lists
from termcast.plans.training.selection import (
    evaluate_and_log,
    holdout_errors_by_segment,
    retrain_and_promote,
    train_select_model,
)
from termcast.plans.training.single_fits import (
    boosting_learning_curve,
    gradient_boosting_fit,
    linear_regression_fit,
    random_forest_fit,
    ridge_coefficients,
)
from termcast.plans.training.tuning import tune_tree_models
from termcast.streaming.accuracy import stream_forecast_accuracy
from termcast.streaming.ingest import (
    stream_file_ingest,
    stream_sum_rule_monitor,
    stream_upsert_terms,
)
from termcast.streaming.models import stream_model_refresh, stream_score_scenarios
from termcast.streaming.panel import stream_dashboard_totals, stream_lags_and_targets
from termcast.streaming.retraining import stream_retrain_and_swap

__all__ = [
    "active_schools_approx",
    "allocate_study_years",
    "append_new_terms",
    "baseline_forecast_metrics",
    "best_model_per_school",
    "best_run_per_version",
    "boosting_learning_curve",
    "build_term_dataset",
    "calendar_mismatches",
    "calendar_targets",
    "cohort_retention",
    "column_profile",
    "compact_terms_table",
    "compare_feature_lists",
    "compulsory_pool",
    "credit_sweep",
    "csv_reject_report",
    "dashboard_insights",
    "dashboard_overview",
    "duplicate_term_keys",
    "eda_report",
    "enrollment_mix_by_term",
    "evaluate_and_log",
    "evaluate_on_current_table",
    "export_terms_csv",
    "feature_drift",
    "feature_importance",
    "feature_target_correlation",
    "fill_missing_terms",
    "forecast_accuracy_by_term",
    "forecast_error_quantiles",
    "full_run",
    "gradient_boosting_fit",
    "holdout_errors_by_segment",
    "intake_vs_plan",
    "issue_term_forecasts",
    "lag_audit",
    "linear_regression_fit",
    "live_vs_logged_accuracy",
    "load_term_files",
    "metric_history_changes",
    "one_hot_features",
    "predict_next_term",
    "preprocess_features",
    "publish_dashboard_data",
    "random_forest_fit",
    "recursive_forecast",
    "refresh_targets",
    "registry_report",
    "registry_to_history",
    "repair_totals",
    "resume_file_load",
    "retrain_and_promote",
    "ridge_coefficients",
    "scenario_coverage_check",
    "school_mean_bootstrap",
    "school_term_effects",
    "school_trend_models",
    "school_year_growth",
    "score_feature_table",
    "score_scenarios",
    "season_mean_bootstrap",
    "seasonal_index",
    "stream_dashboard_totals",
    "stream_file_ingest",
    "stream_forecast_accuracy",
    "stream_lags_and_targets",
    "stream_model_refresh",
    "stream_retrain_and_swap",
    "stream_score_scenarios",
    "stream_sum_rule_monitor",
    "stream_upsert_terms",
    "sum_rule_check",
    "target_alignment",
    "term_gaps",
    "train_select_model",
    "train_test_split",
    "trend_band_bootstrap",
    "tune_tree_models",
    "unify_spellings",
    "upsert_terms",
    "validate_and_quarantine",
    "worst_forecast_misses",
]
