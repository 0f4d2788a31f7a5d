-- uses: backlog_queue
SELECT object_key, feed, queue_no, size_bytes, backlog_files,
    to_json({Records: [{
        body: '' || to_json({
            Records: [{s3: {bucket: {name: 'inbound'},
                object: {key: object_key, size: size_bytes}}}]
        })
    }]})::VARCHAR AS event_json
FROM backlog_queue
WHERE queue_no <= 20
