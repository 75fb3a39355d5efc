SELECT model_version, count(*) AS n, sum(event)::BIGINT AS n_events, (max(n_terms) + 2)::INT AS n_parameters,
    sum(event * (ln(shape / scale) + (shape - 1) * ln(duration / scale)) - pow(duration / scale, shape))
        AS log_likelihood,
    2 * n_parameters - 2 * log_likelihood AS aic
FROM ($_scales) GROUP BY model_version
