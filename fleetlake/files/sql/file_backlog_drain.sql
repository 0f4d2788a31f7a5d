-- uses: backlog_queue
SELECT object_key, feed, size_bytes, (queue_no + 9) // 10 AS batch_no,
    (queue_no - 10 * (batch_no - 1))::INTEGER AS slot_no
FROM backlog_queue
