"""Library jobs that have reference SQL, by name."""

from cellar.plans import features, models, requests, revisions, samples, training, uploads

JOBS = {
    "accuracy_and_f1_by_model": models.accuracy_and_f1_by_model,
    "apply_label_revisions": revisions.apply_label_revisions,
    "as_of_training_table": samples.as_of_training_table,
    "assemble_feature_vectors": requests.assemble_feature_vectors,
    "attach_class_weights": training.attach_class_weights_job,
    "batch_score_requests": requests.batch_score_requests,
    "calibration_bins": models.calibration_bins,
    "calibration_by_wine_type": models.calibration_by_wine_type,
    "champion_model_selection": models.champion_model_selection,
    "class_frequencies": training.class_frequencies_job,
    "column_quality_profile": samples.column_quality_profile,
    "confusion_matrix_by_model": models.confusion_matrix_by_model,
    "dedupe_samples": samples.dedupe_samples,
    "drop_incomplete_samples": samples.drop_incomplete_samples,
    "duplicate_measurement_groups": samples.duplicate_measurement_groups,
    "duplicate_uploads": uploads.duplicate_uploads,
    "feature_correlation_matrix": features.feature_correlation_matrix,
    "feature_drift_psi": requests.feature_drift_psi,
    "feature_scaler_statistics": features.feature_scaler_statistics,
    "incremental_sample_merge": revisions.incremental_sample_merge,
    "late_sample_report": samples.late_sample_report,
    "latest_model_weights": models.latest_model_weights,
    "live_model_accuracy": requests.live_model_accuracy,
    "log_loss_by_model": models.log_loss_by_model,
    "low_confidence_requests": requests.low_confidence_requests,
    "majority_class_baseline": models.majority_class_baseline,
    "maxabs_scale_features": features.maxabs_scale_features,
    "metrics_after_label_revisions": revisions.metrics_after_label_revisions,
    "metrics_by_month": models.metrics_by_month,
    "metrics_by_wine_type": models.metrics_by_wine_type,
    "metrics_by_winery": models.metrics_by_winery,
    "minmax_scale_features": features.minmax_scale_features,
    "out_of_range_requests": requests.out_of_range_requests,
    "per_class_precision_recall": models.per_class_precision_recall,
    "predict_with_weights": models.predict_with_weights,
    "prediction_mix_daily": requests.prediction_mix_daily,
    "prepare_dataset": samples.labelled_vectors,
    "prepare_training_table": samples.prepare_training_table,
    "preview_samples": samples.preview_samples,
    "quality_profile_by_winery": samples.quality_profile_by_winery,
    "quarantine_invalid_samples": samples.quarantine_invalid_samples,
    "request_arrival_lag": requests.request_arrival_lag,
    "rescore_outdated_predictions": requests.rescore_outdated_predictions,
    "revision_impact_by_reviewer": revisions.revision_impact_by_reviewer,
    "softmax_objective": models.softmax_objective,
    "split_leakage_report": samples.split_leakage_report,
    "standard_scale_features": features.standard_scale_features,
    "validate_model_weights": models.validate_model_weights,
}
