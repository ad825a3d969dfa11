-- Feed lines delivered more than once, with their number of copies.
SELECT file_id, line_no, count(*) AS copies FROM feed_rows GROUP BY file_id, line_no HAVING count(*) > 1
