SELECT feed_id, period, pos, doc ->> '$.paywalled' AS paywalled FROM {{shared/file_documents}}
