SELECT file_id, make_timestamp(epoch_us(landed_at)) AS landed_at, objects
FROM (
    SELECT *, CASE json_type(document)
        WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN 'OBJECT' THEN [document]
    END AS objects
    FROM (SELECT *, try_cast(content AS JSON) AS document FROM order_files)
)
WHERE len([item FOR item IN objects IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
