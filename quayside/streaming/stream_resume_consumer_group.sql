-- The messages that the group staging_loader has not read yet.
SELECT DISTINCT topic, partition_no, msg_offset, msg_time, try(decode(msg_value)) AS value_text
FROM topic_messages
LEFT JOIN (SELECT * FROM consumer_offsets WHERE group_id = 'staging_loader') USING (topic, partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
