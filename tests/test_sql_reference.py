"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from tests.compare import assert_same_rows, data_dir, duck_rows
from viewlens.operators import growth, history, label_review, overlap, revisions, sketches, tags, trendlog
from viewlens.plans import evaluation, images, trending
from viewlens.sources import images as image_source
from viewlens.sources import trending as lines

CASES = [
    (trending.trending_csv_ingest, lines.TRENDING_CSV_INGEST_SQL),
    (trending.trending_ragged_recover, lines.TRENDING_RAGGED_RECOVER_SQL),
    (trending.malformed_line_filter, lines.MALFORMED_LINE_FILTER_SQL),
    (trending.country_pair_filter, overlap.COUNTRY_PAIR_FILTER_SQL),
    (trending.distinct_videos_per_category, overlap.DISTINCT_VIDEOS_PER_CATEGORY_SQL),
    (trending.shared_videos, overlap.SHARED_VIDEOS_SQL),
    (trending.category_overlap, overlap.CATEGORY_OVERLAP_SQL),
    (trending.overlap_all_country_pairs, overlap.OVERLAP_ALL_COUNTRY_PAIRS_SQL),
    (trending.appearance_counts, growth.APPEARANCE_COUNTS_SQL),
    (trending.repeat_trending_filter, growth.REPEAT_TRENDING_FILTER_SQL),
    (trending.first_two_views, growth.FIRST_TWO_VIEWS_SQL),
    (trending.view_growth_pct, growth.VIEW_GROWTH_PCT_SQL),
    (trending.growth_threshold_filter, growth.GROWTH_THRESHOLD_FILTER_SQL),
    (trending.growth_ranking, growth.GROWTH_RANKING_SQL),
    (trending.top_growth_per_country, growth.TOP_GROWTH_PER_COUNTRY_SQL),
    (trending.growth_report, growth.GROWTH_REPORT_SQL),
    (trending.trend_log_dedup, trendlog.TREND_LOG_DEDUP_SQL),
    (trending.trend_log_validate, trendlog.TREND_LOG_VALIDATE_SQL),
    (trending.trend_log_upsert, trendlog.TREND_LOG_UPSERT_SQL),
    (trending.trend_log_history, history.TREND_LOG_HISTORY_SQL),
    (trending.monthly_view_gain_report, growth.MONTHLY_VIEW_GAIN_REPORT_SQL),
    (trending.overlap_country_pair_top, overlap.OVERLAP_COUNTRY_PAIR_TOP_SQL),
    (trending.removed_video_purge, trendlog.REMOVED_VIDEO_PURGE_SQL),
    (trending.growth_report_revisions, revisions.GROWTH_REPORT_REVISIONS_SQL),
    (trending.tag_pair_associations, tags.TAG_PAIR_ASSOCIATIONS_SQL),
    (images.training_label_review, label_review.LABEL_REVIEW_SQL),
    (trending.late_arrival_summary, trendlog.LATE_ARRIVAL_SUMMARY_SQL),
    (trending.trending_days_per_video, trendlog.TRENDING_DAYS_PER_VIDEO_SQL),
    (trending.trend_propagation_lag, trendlog.TREND_PROPAGATION_LAG_SQL),
    (trending.heavy_hitter_videos, sketches.HEAVY_HITTER_VIDEOS_SQL),
    (trending.overlap_report, trending.OVERLAP_REPORT_SQL),
    (trending.category_overlap_job, trending.CATEGORY_OVERLAP_JOB_SQL),
    (trending.view_growth_job, trending.VIEW_GROWTH_JOB_SQL),
    (trending.ingest_quality_per_file, trending.INGEST_QUALITY_PER_FILE_SQL),
    (images.labelled_image_ingest, image_source.LABELLED_IMAGE_INGEST_SQL),
    (images.image_validation_quarantine, image_source.IMAGE_VALIDATION_QUARANTINE_SQL),
    (images.assemble_features, image_source.ASSEMBLE_FEATURES_SQL),
    (images.label_distribution, image_source.LABEL_DISTRIBUTION_SQL),
    (images.train_test_leakage, images.TRAIN_TEST_LEAKAGE_SQL),
    (images.knn_distances, images.KNN_DISTANCES_SQL),
    (images.knn_neighbours, images.KNN_NEIGHBOURS_SQL),
    (images.knn_majority_vote, images.KNN_MAJORITY_VOTE_SQL),
    (images.knn_classify_raw, images.KNN_CLASSIFY_RAW_SQL),
    (images.prediction_report, images.PREDICTION_REPORT_SQL),
    (images.knn_k_sweep, images.KNN_K_SWEEP_SQL),
    (evaluation.prediction_line_parse, evaluation.PREDICTION_LINE_PARSE_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.per_class_metrics, evaluation.PER_CLASS_METRICS_SQL),
    (evaluation.accuracy_error, evaluation.ACCURACY_ERROR_SQL),
    (evaluation.confusion_matrix_square, evaluation.CONFUSION_MATRIX_SQUARE_SQL),
    (evaluation.most_confused_pairs, evaluation.MOST_CONFUSED_PAIRS_SQL),
    (evaluation.macro_metrics_summary, evaluation.MACRO_METRICS_SUMMARY_SQL),
    (evaluation.saved_prediction_evaluation, evaluation.SAVED_PREDICTION_EVALUATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder).collect(), duck_rows(folder, sql))
