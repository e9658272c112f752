SELECT try(decode(msg_key)) AS order_key, try(decode(msg_value)) AS payload, topic, msg_partition, msg_offset,
    'confluent_kafka' AS _source
FROM topic_messages
WHERE topic = 'orders'
