-- Announced against landed posts, per page.
SELECT
    page_id,
    result_count AS n_expected,
    count(DISTINCT id) AS n_landed,
    coalesce(['short', 'complete', 'excess'][2 + sign(n_landed - n_expected)], 'no_header')
        AS status
FROM fetch_pages FULL JOIN fetched_posts USING (page_id)
GROUP BY page_id, result_count
