-- The one heartbeat message that each group reads after a new one was published.
WITH earlier AS (
    SELECT msg_offset, try(decode(msg_value)) AS message_text, false AS is_sent_message
    FROM topic_messages WHERE topic = 'heartbeat' AND partition_no = 0
), log AS (
    SELECT * FROM earlier UNION SELECT coalesce(max(msg_offset) + 1, 0), 'Hello!', true FROM earlier
), readers AS (
    SELECT group_id, max(next_offset) FILTER (topic = 'heartbeat' AND partition_no = 0) AS position
    FROM (SELECT * FROM consumer_offsets UNION ALL BY NAME SELECT 'new_group' AS group_id)
    GROUP BY ALL
)
SELECT group_id, received.*, msg_offset + 1 AS next_offset
FROM readers, LATERAL (SELECT * FROM log ORDER BY msg_offset < position, msg_offset LIMIT 1) received
