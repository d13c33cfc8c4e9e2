-- uses: features_before_filling, failure_rule_flags
SELECT rule_name,
       type_group,
       count(*) FILTER (flag AND recorded = 1) AS tp,
       count(*) FILTER (flag AND recorded = 0) AS fp,
       count(*) FILTER (NOT flag AND recorded = 1) AS fn,
       count(*) FILTER (NOT flag AND recorded = 0) AS tn,
       count(*) FILTER (flag IS NULL OR recorded IS NULL OR recorded NOT IN (0, 1)) AS undecided,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score
FROM (
    SELECT type_group,
           unnest(['hdf', 'pwf', 'osf', 'any']) AS rule_name,
           unnest([hdf_rule, pwf_rule, osf_rule, any_rule]) AS flag,
           unnest([hdf, pwf, osf, machine_failure]) AS recorded
    FROM features_before_filling JOIN (SELECT DISTINCT * FROM failure_rule_flags) USING (reading_id)
)
GROUP BY rule_name, type_group
