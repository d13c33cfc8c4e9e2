-- uses: sample_weights
SELECT CASE WHEN machine_type IN ('L', 'M', 'H') THEN machine_type ELSE 'other' END AS type_group,
       machine_failure,
       count(*) AS readings,
       max(custom_weight / balanced_weight) AS boost,
       sum(balanced_weight) / (SELECT sum(balanced_weight) FROM sample_weights) AS balanced_share,
       sum(custom_weight) / (SELECT sum(custom_weight) FROM sample_weights) AS custom_share
FROM sample_weights
GROUP BY type_group, machine_failure
