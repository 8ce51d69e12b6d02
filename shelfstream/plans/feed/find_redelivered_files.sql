-- The files whose sequence of record lines a file with a lower id also has.
WITH contents AS (
    SELECT file_id, list(line ORDER BY line_no)[2:] AS records
    FROM feed_lines
    WHERE trim(line, ' ' || chr(9)) != ''
    GROUP BY file_id
    HAVING count(*) > 1
)
SELECT
    file_id,
    min(file_id) OVER (PARTITION BY contents.records) AS original_file_id,
    len(records) AS records
FROM contents
QUALIFY file_id != original_file_id
