-- The 42 aggregates of each person and election.
SELECT
    id_candidat,
    annee_election,
    count(*) FILTER (w = 'elec_period') AS nb_tweets_elec_period,
    count(*) FILTER (w = 'reserve_period') AS nb_tweets_reserve_period,
    count(*) FILTER (w = 'last_week') AS nb_tweets_last_week,
    count(*) FILTER (w = '1st_concern') AS nb_tweets_1st_concern,
    count(*) FILTER (w = '2nd_concern') AS nb_tweets_2nd_concern,
    count(*) FILTER (w = '3rd_concern') AS nb_tweets_3rd_concern,
    coalesce(sum(likes) FILTER (w = 'elec_period'), 0)::BIGINT AS sum_likes_elec_period,
    coalesce(max(likes) FILTER (w = 'elec_period'), 0) AS max_likes_elec_period,
    coalesce(round(avg(likes) FILTER (w = 'elec_period')), 0) AS avg_likes_elec_period,
    coalesce(sum(likes) FILTER (w = 'reserve_period'), 0)::BIGINT AS sum_likes_reserve_period,
    coalesce(max(likes) FILTER (w = 'reserve_period'), 0) AS max_likes_reserve_period,
    coalesce(round(avg(likes) FILTER (w = 'reserve_period')), 0) AS avg_likes_reserve_period,
    coalesce(sum(likes) FILTER (w = 'last_week'), 0)::BIGINT AS sum_likes_last_week,
    coalesce(max(likes) FILTER (w = 'last_week'), 0) AS max_likes_last_week,
    coalesce(round(avg(likes) FILTER (w = 'last_week')), 0) AS avg_likes_last_week,
    coalesce(sum(likes) FILTER (w = '1st_concern'), 0)::BIGINT AS sum_likes_1st_concern,
    coalesce(max(likes) FILTER (w = '1st_concern'), 0) AS max_likes_1st_concern,
    coalesce(round(avg(likes) FILTER (w = '1st_concern')), 0) AS avg_likes_1st_concern,
    coalesce(sum(likes) FILTER (w = '2nd_concern'), 0)::BIGINT AS sum_likes_2nd_concern,
    coalesce(max(likes) FILTER (w = '2nd_concern'), 0) AS max_likes_2nd_concern,
    coalesce(round(avg(likes) FILTER (w = '2nd_concern')), 0) AS avg_likes_2nd_concern,
    coalesce(sum(likes) FILTER (w = '3rd_concern'), 0)::BIGINT AS sum_likes_3rd_concern,
    coalesce(max(likes) FILTER (w = '3rd_concern'), 0) AS max_likes_3rd_concern,
    coalesce(round(avg(likes) FILTER (w = '3rd_concern')), 0) AS avg_likes_3rd_concern,
    coalesce(sum(retweets) FILTER (w = 'elec_period'), 0)::BIGINT AS sum_retweets_elec_period,
    coalesce(max(retweets) FILTER (w = 'elec_period'), 0) AS max_retweets_elec_period,
    coalesce(round(avg(retweets) FILTER (w = 'elec_period')), 0) AS avg_retweets_elec_period,
    coalesce(sum(retweets) FILTER (w = 'reserve_period'), 0)::BIGINT
        AS sum_retweets_reserve_period,
    coalesce(max(retweets) FILTER (w = 'reserve_period'), 0) AS max_retweets_reserve_period,
    coalesce(round(avg(retweets) FILTER (w = 'reserve_period')), 0) AS avg_retweets_reserve_period,
    coalesce(sum(retweets) FILTER (w = 'last_week'), 0)::BIGINT AS sum_retweets_last_week,
    coalesce(max(retweets) FILTER (w = 'last_week'), 0) AS max_retweets_last_week,
    coalesce(round(avg(retweets) FILTER (w = 'last_week')), 0) AS avg_retweets_last_week,
    coalesce(sum(retweets) FILTER (w = '1st_concern'), 0)::BIGINT AS sum_retweets_1st_concern,
    coalesce(max(retweets) FILTER (w = '1st_concern'), 0) AS max_retweets_1st_concern,
    coalesce(round(avg(retweets) FILTER (w = '1st_concern')), 0) AS avg_retweets_1st_concern,
    coalesce(sum(retweets) FILTER (w = '2nd_concern'), 0)::BIGINT AS sum_retweets_2nd_concern,
    coalesce(max(retweets) FILTER (w = '2nd_concern'), 0) AS max_retweets_2nd_concern,
    coalesce(round(avg(retweets) FILTER (w = '2nd_concern')), 0) AS avg_retweets_2nd_concern,
    coalesce(sum(retweets) FILTER (w = '3rd_concern'), 0)::BIGINT AS sum_retweets_3rd_concern,
    coalesce(max(retweets) FILTER (w = '3rd_concern'), 0) AS max_retweets_3rd_concern,
    coalesce(round(avg(retweets) FILTER (w = '3rd_concern')), 0) AS avg_retweets_3rd_concern
FROM (SELECT DISTINCT id_candidat, annee_election FROM {candidacy_view})
LEFT JOIN (SELECT *, like_counts AS likes, retweet_counts AS retweets FROM {window_posts})
    USING (id_candidat, annee_election)
GROUP BY id_candidat, annee_election
