-- The twenty words whose share of a year's posts most exceeds their share of all other posts.
WITH dated AS MATERIALIZED (
    SELECT year(publication_date) AS annee,
        tweet_id IN (SELECT tweet_id FROM {concern_posts}) AS is_matched,
        list_distinct([
            upper(replace(word, 'ß', 'SS'))
            FOR word IN regexp_extract_all(content, '\pL[\pL\pM]*')
        ]) AS words
    FROM {flatten_posts}
    WHERE content IS NOT NULL AND publication_date IS NOT NULL
),
counted AS (
    SELECT annee, word, count(*) AS n_posts, count(*) FILTER (is_matched) AS n_matched,
        (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS n_other
    FROM (SELECT annee, is_matched, unnest(words) AS word FROM dated)
    GROUP BY annee, word
),
shares AS (
    SELECT *, n_posts / own AS p, (n_other + 1) / ((SELECT count(*) FROM dated) - own + 1) AS q
    FROM counted JOIN (SELECT annee, count(*) AS own FROM dated GROUP BY annee) USING (annee)
    WHERE annee IN (SELECT annee FROM contexte_elections)
)
SELECT annee, word,
    row_number() OVER (PARTITION BY annee ORDER BY p * ln(p / q) DESC, word)::INTEGER AS word_rank,
    n_posts, n_other, p * ln(p / q) AS score, n_matched
FROM shares WHERE p > q
QUALIFY word_rank <= 20
