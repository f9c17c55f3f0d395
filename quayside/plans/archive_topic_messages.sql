-- Every message once, decoded where its bytes are valid UTF-8.
SELECT
    topic,
    partition_no,
    msg_offset,
    msg_time,
    msg_time::DATE AS msg_date,
    try(decode(msg_key)) AS key_text,
    try(decode(msg_value)) AS value_text,
    octet_length(msg_value)::INT AS value_bytes,
    count(*) AS deliveries
FROM topic_messages
GROUP BY ALL
