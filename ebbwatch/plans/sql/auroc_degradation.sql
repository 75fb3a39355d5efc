WITH labelled AS ($_by_cohort), measured AS ($_quality)
SELECT cohort, coalesce(n, 0) AS n_labelled, auroc,
    coalesce(auroc - (SELECT arg_min(auroc, grp) FROM measured WHERE both_classes), 0) AS auroc_delta,
    if(auroc < 0.7, 'RETRAIN', 'OK') AS alert
FROM (SELECT DISTINCT cohort FROM scored_cohorts) LEFT JOIN measured ON grp = cohort
