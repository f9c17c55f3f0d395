-- Gaps, redeliveries, clock reversals and balance per partition.
WITH steps AS (
    SELECT
        *,
        msg_offset - lag(msg_offset) OVER log - 1 AS skipped,
        msg_time < lag(msg_time) OVER log AS goes_back
    FROM (SELECT topic, partition_no, msg_offset, msg_time, count(*) AS copies FROM topic_messages GROUP BY ALL)
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
SELECT
    topic,
    partition_no,
    count(*) AS messages,
    sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (skipped > 0) AS gaps,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    coalesce(max(skipped), 0) AS largest_gap,
    count(*) FILTER (goes_back) AS time_reversals,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM steps
GROUP BY topic, partition_no
