-- The time span to ask for, per target that has time left to collect.
SELECT account, period, date_trunc('second', resume_from) AS start_time,
    date_trunc('second', plan.end_time) AS end_time
FROM {collection_plan} AS plan
WHERE resume_from <= plan.end_time
