-- Pages numbered breadth first from the first pages; a page is entered only once.
WITH RECURSIVE reached(page_id, first_page_id, page_number) USING KEY (page_id) AS (
    SELECT DISTINCT page_id, page_id, 1 FROM fetch_pages WHERE page_token IS NULL
    UNION ALL
    SELECT b.page_id, min(first_page_id), min(page_number) + 1
    FROM reached
    JOIN fetch_pages AS a USING (page_id)
    JOIN fetch_pages AS b ON b.account = a.account AND b.page_token = a.next_token
    WHERE b.page_id NOT IN (SELECT page_id FROM recurring.reached)
    GROUP BY b.page_id
)
SELECT DISTINCT page_id, account, first_page_id, page_number
FROM fetch_pages LEFT JOIN reached USING (page_id)
