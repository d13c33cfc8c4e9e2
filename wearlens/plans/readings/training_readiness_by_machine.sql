-- uses: features_before_filling
SELECT machine_id,
       count(*) FILTER (machine_failure IN (0, 1)) AS labelled,
       count(*) FILTER (machine_failure = 1) AS failures,
       CASE WHEN labelled < 20 THEN 'unstable' WHEN labelled < 100 THEN 'small' ELSE 'adequate' END AS size_tier,
       failures IN (0, labelled) AS single_class,
       CASE WHEN 1 IN (failures, labelled - failures) THEN 'plain' ELSE 'stratified' END AS split_kind,
       labelled - (CASE WHEN split_kind = 'plain' THEN round(labelled / 5)
                        ELSE round(failures / 5) + round((labelled - failures) / 5) END)::BIGINT AS train_size,
       labelled - train_size AS test_size,
       CASE WHEN train_size < 10 THEN 'refuse'
            WHEN test_size < 5 OR single_class OR size_tier != 'adequate' THEN 'warn' ELSE 'ok' END AS verdict
FROM features_before_filling
GROUP BY machine_id
