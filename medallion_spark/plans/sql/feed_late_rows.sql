-- Per landed file: distinct lines, lines scraped over 7 days before landing, worst delay.
WITH lines AS (
    SELECT DISTINCT file_id, line_no,
           CASE WHEN regexp_full_match(date_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_scraped AS DATE) END AS scraped
    FROM feed_rows
)
SELECT f.file_id,
       count(l.line_no) AS lines,
       count(*) FILTER (WHERE CAST(f.landed_at AS DATE) - l.scraped > 7) AS late_lines,
       CAST(max(CAST(f.landed_at AS DATE) - l.scraped) AS INTEGER) AS max_delay_days
FROM feed_files f LEFT JOIN lines l ON l.file_id = f.file_id
GROUP BY f.file_id
