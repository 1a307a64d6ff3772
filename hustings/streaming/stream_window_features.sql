-- Once all records have arrived, the aggregates are those of a full extraction.
SELECT * FROM {post_aggregates}
