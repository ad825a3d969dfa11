-- Per feed file: null listing ids and listing ids on more than one row.
WITH ids AS (SELECT file_id, listing_id, count(*) AS n FROM feed_rows GROUP BY file_id, listing_id),
per_file AS (
    SELECT file_id,
           coalesce(sum(n) FILTER (WHERE listing_id IS NULL), 0) AS null_ids,
           count(*) FILTER (WHERE listing_id IS NOT NULL AND n > 1) AS repeated_ids
    FROM ids GROUP BY file_id
)
SELECT file_id, null_ids, repeated_ids,
       CASE WHEN null_ids > 0 OR repeated_ids > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM per_file
