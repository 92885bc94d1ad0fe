-- uses: order_documents
SELECT
    file_id,
    CASE
        WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
        WHEN objects IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS status,
    coalesce(len(objects), 0) AS records,
    strlen(content) AS size_bytes,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM order_files
LEFT JOIN order_documents USING (file_id)
