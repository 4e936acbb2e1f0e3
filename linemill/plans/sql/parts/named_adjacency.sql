adjacency AS (
    SELECT line_id, file_date, ids[1] AS page, ids[2:] AS links
    FROM (SELECT *, regexp_extract_all(line, '[^: ]+') AS ids FROM named_link_lines)
    WHERE len(ids) > 0
)
