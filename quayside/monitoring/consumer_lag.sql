-- Unread messages per consumer group and partition.
WITH messages AS (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_time FROM topic_messages
), assignments AS (
    SELECT group_id, topic, partition_no FROM consumer_offsets
    UNION
    SELECT group_id, topic, partition_no
    FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets) JOIN messages USING (topic)
)
SELECT
    group_id,
    topic,
    partition_no,
    next_offset,
    max(msg_offset) AS last_offset,
    count(msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_messages,
    min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_time
FROM assignments
LEFT JOIN consumer_offsets USING (group_id, topic, partition_no)
LEFT JOIN messages USING (topic, partition_no)
GROUP BY ALL
