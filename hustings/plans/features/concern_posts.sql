-- Posts that hold a keyword of their year's election. The pattern doubles lone backslashes.
WITH keywords AS (
    SELECT annee, unnest([1, 2, 3]) AS concern,
        unnest([preoccupation1, preoccupation2, preoccupation3]) AS keyword
    FROM contexte_elections
),
patterns AS (
    SELECT *, array_to_string(
        [if(token = '\', '\\', token) FOR token IN regexp_extract_all(keyword, '(?s)\\[%_\\]|.')],
        ''
    ) AS pattern
    FROM keywords
    WHERE keyword <> ''
)
SELECT tweet_id, concern, annee, keyword, author_id
FROM {flatten_posts} JOIN patterns ON annee = year(publication_date)
WHERE upper(replace(content, 'ß', 'SS'))
    LIKE '%' || upper(replace(pattern, 'ß', 'SS')) || '%' ESCAPE '\'
