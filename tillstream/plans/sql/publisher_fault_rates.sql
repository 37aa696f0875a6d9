SELECT publisher, outcome, count(*) AS messages, min(enqueuedtime) AS first_seen, max(enqueuedtime) AS last_seen,
       count(*) / sum(count(*)) OVER (PARTITION BY publisher) AS share
FROM (SELECT DISTINCT ON (partitionid, sequencenumber) * FROM validated_rows)
GROUP BY publisher, outcome
