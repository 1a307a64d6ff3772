-- Every archive record with its upper-cased hashtags, and its id and UTC time where readable.
SELECT
    *,
    try_cast(regexp_extract(id, '^\d+$') AS BIGINT) AS tweet_id,
    make_timestamp(epoch_us(try_strptime(
        regexp_extract(
            created_at, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)$'
        ),
        '%Y-%m-%d %H:%M:%S%z'
    ))) AS posted_at,
    coalesce([upper(replace(h.tag, 'ß', 'SS')) FOR h IN entities.hashtags IF h.tag IS NOT NULL], [])
        AS tags
FROM posts
