-- The posts of the older files, with their sentiment and without ASCII punctuation.
WITH posts AS (
    SELECT file_name, file_pos, unnest(json_transform(element, '{
        "id": "VARCHAR", "text": "VARCHAR", "created_at": "VARCHAR", "author_id": "BIGINT",
        "entities": {"hashtags": [{"tag": "VARCHAR"}]},
        "public_metrics": {"retweet_count": "INTEGER", "reply_count": "INTEGER",
                           "like_count": "INTEGER", "quote_count": "INTEGER"},
        "reply_settings": "VARCHAR", "possibly_sensitive": "BOOLEAN",
        "label": "VARCHAR", "polarity": "DOUBLE"
    }'))
    FROM (
        SELECT file_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS file_pos
        FROM {legacy_arrays}
    )
),
chosen AS {first_copies}
SELECT flat.* EXCLUDE content, label, polarity,
    regexp_replace(content, '[[:punct:]]', '', 'g') AS content
FROM {post_columns} AS flat JOIN chosen USING (tweet_id)
