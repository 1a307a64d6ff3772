-- What a collection run brings per target, per period and in total.
WITH outcomes AS (
    SELECT account, period, has_archive, count(tweet_id) AS held,
        count(*) FILTER (origin <> 'stored') AS accepted
    FROM {collection_plan} LEFT JOIN {collect_posts} USING (account, period)
    GROUP BY ALL
)
SELECT
    ['target', 'period', 'total'][1 + grouping(account) + grouping(period)] AS level,
    account,
    period,
    count(*) AS n_targets,
    count(*) FILTER (NOT has_archive) AS n_first_time,
    coalesce(sum(accepted), 0)::BIGINT AS n_accepted,
    count(*) FILTER (accepted > 0) AS n_grown,
    count(*) FILTER (held = 0) AS n_without_posts
FROM outcomes
GROUP BY ROLLUP (period, account)
