-- uses: order_documents
SELECT
    file_id, landed_at, position, label,
    replace(lower(label), ' ', '_') AS name,
    item ->> label AS text,
    json_type(item -> label) AS kind
FROM (
    SELECT *, unnest(list_append(json_keys(item), NULL)) AS label
    FROM (
        SELECT file_id, landed_at, unnest(objects) AS item, unnest(range(len(objects))) AS position
        FROM order_documents
    )
)
