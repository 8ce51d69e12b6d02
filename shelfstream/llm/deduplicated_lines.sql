WITH texts AS (
    SELECT doc_id, text, row_number() OVER (ORDER BY doc_id NULLS LAST) AS place
    FROM (SELECT DISTINCT doc_id, text FROM documents)
),
lines AS (
    SELECT place, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT place, string_split(text, chr(10)) AS parts FROM texts)
),
windows AS (
    SELECT
        place,
        line_no AS first_line,
        lead(line_no, 2) OVER in_order AS last_line,
        [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW in_order AS (PARTITION BY place ORDER BY line_no)
    QUALIFY last_line IS NOT NULL
),
removed AS (
    SELECT DISTINCT place, unnest(generate_series(first_line, last_line)) AS line_no, true AS gone
    FROM (
        FROM windows
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY place, first_line) > 1
    )
),
cleaned AS (
    SELECT
        place,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text,
        count(gone) AS n_removed_lines
    FROM lines LEFT JOIN removed USING (place, line_no)
    GROUP BY place
)
SELECT d.doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND d.text IS NOT DISTINCT FROM t.text
LEFT JOIN cleaned USING (place)
