WITH nested AS {{shared/file_documents}}
SELECT * FROM {{shared/flat_documents}}
