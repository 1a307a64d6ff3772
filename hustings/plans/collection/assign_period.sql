-- Each fetched post with the period it falls in.
SELECT tweet_id, w.period, author_id, created_at,
    EXISTS (FROM collection_targets AS t WHERE t.account = author_id AND t.period = w.period)
        AS is_targeted
FROM {latest_copies}
LEFT JOIN collection_windows AS w ON created_at BETWEEN start_time AND end_time
