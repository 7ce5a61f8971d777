SELECT feed_id, period, pos, doc ->> '$._id' AS id FROM {{shared/file_documents}}
