-- uses: features_before_filling
SELECT coalesce(own_group, 'all') AS type_group,
       failure_mode,
       count(*) FILTER (mode_label IN (0, 1)) AS inspected,
       count(*) FILTER (mode_label = 1) AS cases,
       coalesce(cases / nullif(inspected, 0), 0) AS case_rate
FROM (
    SELECT type_group AS own_group,
           unnest(['twf', 'hdf', 'pwf', 'osf', 'rnf']) AS failure_mode,
           unnest([twf, hdf, pwf, osf, rnf]) AS mode_label
    FROM features_before_filling
)
GROUP BY failure_mode, ROLLUP (own_group)
