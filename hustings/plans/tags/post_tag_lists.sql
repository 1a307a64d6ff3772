-- Every post with its upper-cased hashtags.
SELECT tweet_id, tags FROM {first_copies}
