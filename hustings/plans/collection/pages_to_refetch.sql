-- Announced tokens without an answer, tokens whose every answer is short, and short first pages
-- that no later first page has made good.
WITH judged AS (
    SELECT DISTINCT *, result_count <= (
        SELECT count(DISTINCT id) FROM fetched_posts AS f WHERE f.page_id = p.page_id
    ) AS is_complete,
    (SELECT list(id) FROM fetched_posts AS f WHERE f.page_id = p.page_id) AS ids
    FROM fetch_pages AS p
), faulty AS (
    SELECT account, next_token AS page_token, 'lost' AS reason, min(page_id) AS page_id
    FROM judged AS a
    WHERE next_token IS NOT NULL AND NOT EXISTS (
        FROM judged AS b WHERE b.account = a.account AND b.page_token = a.next_token
    )
    GROUP BY account, next_token
    UNION ALL
    SELECT account, page_token, 'short', min(page_id)
    FROM judged WHERE page_token IS NOT NULL
    GROUP BY account, page_token HAVING NOT bool_or(is_complete)
    UNION ALL
    SELECT account, NULL, 'short', page_id
    FROM judged AS a
    WHERE page_token IS NULL AND NOT is_complete AND NOT EXISTS (
        FROM judged AS b
        WHERE b.account = a.account AND b.page_token IS NULL AND b.is_complete
            AND (b.fetched_at, b.page_id) > (a.fetched_at, a.page_id)
            AND b.ids IS NOT NULL AND (a.ids IS NULL OR list_has_any(a.ids, b.ids))
    )
)
SELECT faulty.*, min(start_time) AS start_time, max(end_time) AS end_time
FROM faulty LEFT JOIN fetched_posts AS f ON f.page_id = faulty.page_id
LEFT JOIN collection_windows ON created_at BETWEEN start_time AND end_time
GROUP BY ALL
