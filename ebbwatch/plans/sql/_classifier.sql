SELECT * FROM classifier_models ORDER BY model_version DESC LIMIT 1
