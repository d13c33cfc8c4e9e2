-- uses: filled_values, stratified_split
WITH train AS (
    SELECT feature, value FROM filled_values JOIN stratified_split USING (reading_id) WHERE split_name = 'train'
), cut AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.25, 0.5, 0.75]))) AS cuts,
           min(value) AS lowest, max(value) AS highest, count(*) AS n
    FROM train
    GROUP BY feature
), binned AS (
    SELECT feature, value, len(list_filter(cuts, lambda point: point < value)) AS bin_no
    FROM train JOIN cut USING (feature)
)
SELECT feature,
       bin_no,
       max(CASE WHEN bin_no = 0 THEN lowest ELSE cuts[bin_no] END) AS lower_bound,
       max(CASE WHEN bin_no = len(cuts) THEN highest ELSE cuts[bin_no + 1] END) AS upper_bound,
       count(value) AS readings,
       readings / max(n) AS share,
       coalesce(avg(value), 0) AS mean_value,
       coalesce(stddev_pop(value), 0) AS std_value
FROM (SELECT *, unnest(range(len(cuts) + 1)) AS bin_no FROM cut) LEFT JOIN binned USING (feature, bin_no)
GROUP BY feature, bin_no
