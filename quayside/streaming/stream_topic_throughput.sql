-- Deliveries, messages and bytes per topic and hour.
SELECT
    topic,
    date_trunc('hour', msg_time) AS window_start,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(msg_key) AS unkeyed_messages
FROM (SELECT *, count(*) AS copies FROM topic_messages GROUP BY ALL)
GROUP BY ALL
