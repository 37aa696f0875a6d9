SELECT entity, partitionid, lag(sequencenumber) OVER rising + 1 AS first_missing, sequencenumber - 1 AS last_missing,
       sequencenumber - lag(sequencenumber) OVER rising - 1 AS missing_count,
       lag(enqueuedtime) OVER rising AS time_before, enqueuedtime AS time_after
FROM hub_messages
WINDOW rising AS (PARTITION BY entity, partitionid ORDER BY sequencenumber)
QUALIFY missing_count > 0
